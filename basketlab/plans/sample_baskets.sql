-- Reference result of sample_baskets, in DuckDB SQL over the tables as views.
WITH
lines AS (SELECT line_id, any_value(line) AS line FROM basket_lines GROUP BY line_id)
SELECT line_id, line FROM lines
WHERE ('0x' || substr(md5('810:' || CAST(line_id AS VARCHAR)), 1, 8))::BIGINT < CAST(0.02 AS DOUBLE) * 4294967296.0
