"""Market-basket analytics on Spark DataFrames.

Reads baskets from text files or tables, samples and compacts them, mines
frequent itemsets, derives confidence-scored rules and recommends items,
all as DataFrame operators planned by Catalyst.
"""

__version__ = "0.1.0"
