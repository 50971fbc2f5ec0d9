-- Reference result of ingest_query_lines, in DuckDB SQL over the tables as views.
WITH
qlines AS (
  SELECT line_id, line, next_item, received_at FROM query_lines
),
qparsed AS (
  SELECT *,
    CASE WHEN s = '' THEN 'blank'
         WHEN list_contains(tk, '') THEN 'empty_token'
         WHEN NOT list_bool_and(list_transform(tk, lambda t: regexp_full_match(t, '[+-]?[0-9]+'))) THEN 'not_integer'
         WHEN list_bool_or(list_transform(tk, lambda t: TRY_CAST(t AS INTEGER) IS NULL)) THEN 'out_of_range'
    END AS reason,
    list_transform(tk, lambda t: TRY_CAST(t AS INTEGER)) AS vals
  FROM (
    SELECT *, string_split(translate(s, '０１２３４５６７８９', '0123456789'), ' ') AS tk
    FROM (SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM qlines)
  )
),
qbaskets AS (
  SELECT line_id AS basket_id, list_sort(list_distinct(vals)) AS items, next_item, received_at
  FROM qparsed WHERE reason IS NULL
)
SELECT basket_id, items, next_item, received_at FROM qbaskets
