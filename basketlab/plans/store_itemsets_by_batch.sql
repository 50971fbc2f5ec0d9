-- Reference result of store_itemsets_by_batch, in DuckDB SQL over the tables as views.
WITH RECURSIVE
src AS (
  SELECT {'store_id': store_id, 'batch_id': batch_id} AS g,
    list_sort(list_distinct(list_filter(items, lambda i: i IS NOT NULL))) AS items, 1 AS weight
  FROM receipts WHERE items IS NOT NULL
),
th AS (SELECT g, count(*) AS n, CAST(ceil(CAST(0.02 AS DOUBLE) * CAST(count(*) AS DOUBLE)) AS BIGINT) AS mc FROM src GROUP BY g),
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
fi AS (SELECT s.g, s.items, sum(s.weight) AS freq FROM sub s JOIN th t USING (g) GROUP BY s.g, s.items, t.mc HAVING sum(s.weight) >= t.mc)
SELECT fi.g.store_id AS store_id, fi.g.batch_id AS batch_id, fi.items, fi.freq, CAST(fi.freq AS DOUBLE) / th.n AS share
FROM fi JOIN th USING (g)
