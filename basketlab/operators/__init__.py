"""DataFrame operators: baskets, mining, rules, ranking and sketches."""
