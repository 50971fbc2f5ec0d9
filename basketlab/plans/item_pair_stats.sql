-- Reference result of item_pair_stats, in DuckDB SQL over the tables as views.
WITH
lines AS (
  SELECT line_id, any_value(line) AS line
  FROM basket_lines
  GROUP BY line_id
),
parsed AS (
  SELECT *,
    CASE WHEN s = '' THEN 'blank'
         WHEN list_contains(tk, '') THEN 'empty_token'
         WHEN NOT list_bool_and(list_transform(tk, lambda t: regexp_full_match(t, '[+-]?[0-9]+'))) THEN 'not_integer'
         WHEN list_bool_or(list_transform(tk, lambda t: TRY_CAST(t AS INTEGER) IS NULL)) THEN 'out_of_range'
    END AS reason,
    list_transform(tk, lambda t: TRY_CAST(t AS INTEGER)) AS vals
  FROM (
    SELECT *, string_split(translate(s, '０１２３４５６７８９', '0123456789'), ' ') AS tk
    FROM (SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM lines)
  )
),
baskets AS (
  SELECT line_id AS basket_id, list_sort(list_distinct(vals)) AS items, len(vals) AS n_tokens
  FROM parsed WHERE reason IS NULL
),
n AS (SELECT count(*) AS n FROM baskets),
bi AS (SELECT basket_id, unnest(items) AS item FROM baskets),
one AS (SELECT item, count(*) AS c FROM bi GROUP BY item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_ab FROM bi a JOIN bi b ON a.basket_id = b.basket_id AND a.item < b.item
  GROUP BY 1, 2 HAVING count(*) >= greatest(CAST(ceil(CAST(0.003 AS DOUBLE) * CAST((SELECT n FROM n) AS DOUBLE)) AS BIGINT), 1)
)
SELECT p.item_a, p.item_b, p.n_ab, CAST(p.n_ab AS DOUBLE) / n.n AS support, CAST(p.n_ab AS DOUBLE) / oa.c AS conf_ab,
  CAST(p.n_ab AS DOUBLE) / ob.c AS conf_ba, CAST(p.n_ab AS DOUBLE) * n.n / (CAST(oa.c AS DOUBLE) * ob.c) AS lift
FROM pairs p JOIN one oa ON oa.item = p.item_a JOIN one ob ON ob.item = p.item_b, n
