-- Reference result of conditional_baskets, in DuckDB SQL over the tables as views.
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
fitems AS (
  SELECT item, count(*) AS freq FROM (SELECT unnest(items) AS item FROM baskets)
  GROUP BY item HAVING count(*) >= greatest(CAST(ceil(CAST(0.03 AS DOUBLE) * CAST((SELECT n FROM n) AS DOUBLE)) AS BIGINT), 1)
),
ranked AS (SELECT item, freq, CAST(row_number() OVER (ORDER BY freq DESC, item) - 1 AS INTEGER) AS rank FROM fitems),
rb AS (
  SELECT e.basket_id, list(struct_pack(r := r.rank, i := r.item) ORDER BY r.rank) AS o
  FROM (SELECT basket_id, unnest(items) AS item FROM baskets) e JOIN ranked r USING (item)
  GROUP BY e.basket_id
)
SELECT o[k].i AS item, list_transform(o[1:k - 1], lambda x: x.i) AS prefix, count(*) AS weight
FROM (SELECT o, unnest(range(1, len(o) + 1)) AS k FROM rb)
GROUP BY ALL
