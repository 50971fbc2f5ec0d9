-- Reference result of type_recommendations, in DuckDB SQL over the tables as views.
WITH RECURSIVE
obi AS (SELECT DISTINCT l_orderkey AS basket_id, p_type AS item FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_type IS NOT NULL),
codes AS (SELECT item, CAST(row_number() OVER (ORDER BY item) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT item FROM obi)),
bb AS (SELECT basket_id, list_sort(list(c.code)) AS items FROM obi JOIN codes c USING (item) GROUP BY basket_id),
th AS (SELECT 0 AS g, greatest(CAST(ceil(CAST(0.092 AS DOUBLE) * CAST((SELECT count(*) FROM bb) AS DOUBLE)) AS BIGINT), 1) AS mc),
src AS (SELECT 0 AS g, items, 1 AS weight FROM bb),
w AS (SELECT g, items, sum(weight) AS weight FROM src GROUP BY g, items),
wi AS (SELECT row_number() OVER () AS bid, g, items, weight FROM w),
bi AS (SELECT bid, g, weight, unnest(items) AS item FROM wi),
f1 AS (SELECT b.g, b.item FROM bi b JOIN th t USING (g) GROUP BY b.g, b.item, t.mc HAVING sum(b.weight) >= t.mc),
bf AS (SELECT b.bid, b.g, b.weight, b.item FROM bi b SEMI JOIN f1 f USING (g, item)),
fp AS (
  SELECT x.g, x.item AS a, y.item AS b FROM bf x JOIN bf y ON x.bid = y.bid AND x.item < y.item
  JOIN th t ON t.g = x.g
  GROUP BY x.g, x.item, y.item, t.mc HAVING sum(x.weight) >= t.mc
),
sub(bid, g, weight, items, top) AS (
  SELECT bid, g, weight, [item], item FROM bf
  UNION ALL
  SELECT s.bid, s.g, s.weight, list_append(s.items, b.item), b.item
  FROM sub s JOIN bf b ON b.bid = s.bid AND b.item > s.top
  JOIN fp fp ON fp.g = s.g AND fp.a = s.top AND fp.b = b.item
),
fi AS (SELECT s.g, s.items, sum(s.weight) AS freq FROM sub s JOIN th t USING (g) GROUP BY s.g, s.items, t.mc HAVING sum(s.weight) >= t.mc),
ex AS (SELECT items, freq, unnest(items) AS consequent FROM fi WHERE len(items) > 1),
rules AS (
  SELECT list_filter(ex.items, lambda i: i <> ex.consequent) AS antecedent, ex.consequent,
    CAST(ex.freq AS DOUBLE) / a.freq AS confidence, ex.freq AS n_rule
  FROM ex JOIN fi a ON a.items = list_filter(ex.items, lambda i: i <> ex.consequent)
),
cand AS (
  SELECT q.basket_id, r.consequent, r.confidence FROM bb q JOIN rules r
    ON list_has_all(q.items, r.antecedent) AND NOT list_contains(q.items, r.consequent)
),
best AS (
  SELECT basket_id, consequent AS item, confidence FROM cand
  QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY confidence DESC, consequent) = 1
)
SELECT q.basket_id, c.item, b.confidence FROM bb q LEFT JOIN best b USING (basket_id) LEFT JOIN codes c ON c.code = b.item
