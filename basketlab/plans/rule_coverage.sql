-- Reference result of rule_coverage, in DuckDB SQL over the tables as views.
WITH
qlines AS (
  SELECT line_id, line FROM query_lines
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
  SELECT line_id AS basket_id, list_sort(list_distinct(vals)) AS items
  FROM qparsed WHERE reason IS NULL
),
grules AS (
  SELECT rule_id, list_sort(list_distinct(list_filter(antecedent, lambda x: x IS NOT NULL))) AS ante, consequent, confidence
  FROM given_rules WHERE consequent IS NOT NULL AND antecedent IS NOT NULL
)
SELECT r.rule_id, count(q.basket_id) AS n_hold, count(q.basket_id) FILTER (WHERE NOT list_contains(q.items, r.consequent)) AS n_apply
FROM grules r LEFT JOIN qbaskets q ON list_has_all(q.items, r.ante)
GROUP BY r.rule_id
