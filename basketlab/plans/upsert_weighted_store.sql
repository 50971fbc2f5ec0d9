-- Reference result of upsert_weighted_store, in DuckDB SQL over the tables as views.
WITH
latest AS (
  SELECT * FROM weighted_baskets w
  WHERE loaded_at = (SELECT max(loaded_at) FROM weighted_baskets v WHERE v.batch_id = w.batch_id)
),
store AS (
  SELECT list_sort(list_distinct(list_filter(items, lambda x: x IS NOT NULL))) AS items, weight
  FROM latest WHERE items IS NOT NULL AND weight IS NOT NULL AND weight > 0
)
SELECT items, CAST(sum(weight) AS BIGINT) AS weight, count(*) AS n_rows FROM store GROUP BY items
