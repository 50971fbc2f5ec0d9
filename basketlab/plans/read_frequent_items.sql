-- Reference result of read_frequent_items, in DuckDB SQL over the tables as views.
WITH
first AS (SELECT * FROM saved_item_lists ORDER BY line_id LIMIT 1),
fparsed AS (
  SELECT *,
    CASE WHEN s = '' THEN 'blank'
         WHEN list_contains(tk, '') THEN 'empty_token'
         WHEN NOT list_bool_and(list_transform(tk, lambda t: regexp_full_match(t, '[+-]?[0-9]+'))) THEN 'not_integer'
         WHEN list_bool_or(list_transform(tk, lambda t: TRY_CAST(t AS INTEGER) IS NULL)) THEN 'out_of_range'
    END AS reason,
    list_transform(tk, lambda t: TRY_CAST(t AS INTEGER)) AS vals
  FROM (
    SELECT *, string_split(translate(s, '０１２３４５６７８９', '0123456789'), ' ') AS tk
    FROM (SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM first)
  )
)
SELECT unnest(CASE WHEN reason IS NULL THEN vals ELSE error('malformed') END) AS item,
  CAST(unnest(range(len(vals))) AS INTEGER) AS rank FROM fparsed
