WITH
-- use: configs
stocks AS (
  SELECT config_id, json_extract(doc, '$.stocks') AS arr
  FROM cfg_latest WHERE json_type(doc, '$.stocks') = 'ARRAY'
),
watched AS (
  SELECT DISTINCT config_id, json_extract_string(arr, pos - 1) AS exchange_symbol
  FROM (SELECT config_id, arr, unnest(range(1, CAST(json_array_length(arr) AS BIGINT) + 1)) AS pos FROM stocks) s
  WHERE json_type(arr -> (pos - 1)) = 'VARCHAR'
),
per_symbol AS (
  SELECT exchange_symbol, count(*) AS bars, max(event_date) AS latest_event_date
  FROM bar_batches WHERE run_date = DATE '2024-06-24' GROUP BY exchange_symbol
)
SELECT w.config_id, w.exchange_symbol, coalesce(p.bars, 0) AS bars, p.latest_event_date
FROM watched w LEFT JOIN per_symbol p USING (exchange_symbol)
