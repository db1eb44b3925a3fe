WITH
-- use: configs
stocks AS (
  SELECT config_id, json_extract(doc, '$.stocks') AS arr
  FROM cfg WHERE is_object AND json_type(doc, '$.stocks') = 'ARRAY'
)
SELECT config_id, CAST(pos AS INTEGER) AS position,
       CASE WHEN json_type(arr -> (pos - 1)) = 'VARCHAR'
            THEN json_extract_string(arr, pos - 1) END AS exchange_symbol
FROM (SELECT config_id, arr, unnest(range(1, CAST(json_array_length(arr) AS BIGINT) + 1)) AS pos FROM stocks) s
