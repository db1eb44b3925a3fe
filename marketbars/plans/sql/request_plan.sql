WITH
-- use: configs
stocks AS (
  SELECT config_id, json_extract(doc, '$.stocks') AS arr
  FROM cfg_latest WHERE json_type(doc, '$.stocks') = 'ARRAY'
),
watched AS (
  SELECT DISTINCT json_extract_string(arr, pos - 1) AS ticker
  FROM (SELECT config_id, arr, unnest(range(1, CAST(json_array_length(arr) AS BIGINT) + 1)) AS pos
        FROM stocks) s
  WHERE json_type(arr -> (pos - 1)) = 'VARCHAR'
)
SELECT ticker, 'day' AS timespan, DATE '2024-06-16' AS range_from, DATE '2024-06-24' AS range_to,
       '/v2/aggs/ticker/' || ticker || '/range/1/day/2024-06-16/2024-06-24' AS path
FROM watched
