resp AS (
  SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id
),
resp_parsed AS (
  SELECT *,
         coalesce(json_valid(body), false) AS is_json,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
         CASE WHEN NOT coalesce(json_valid(body), false) THEN NULL
              WHEN json_type(body) <> 'OBJECT' THEN NULL
              WHEN json_type(body, '$.results') = 'ARRAY'
              THEN json_array_length(body, '$.results') END AS n_results
  FROM resp
),
resp_outcome AS (
  SELECT *,
         CASE WHEN http_status = 429 THEN 'rate_limited'
              WHEN http_status IS NOT NULL AND http_status <> 200 THEN 'http_error'
              WHEN http_status IS NULL OR NOT is_json THEN 'request_error'
              WHEN n_results IS NULL OR n_results = 0 THEN 'empty'
              ELSE 'ok' END AS outcome,
         http_status = 200 AND n_results IS NOT NULL AS usable
  FROM resp_parsed
),
resp_items AS (
  SELECT response_id, ticker, timespan, CAST(idx - 1 AS INTEGER) AS result_index,
         json_extract(body, '$.results[' || (idx - 1) || ']') AS item
  FROM (SELECT *, unnest(range(1, CAST(n_results AS BIGINT) + 1)) AS idx
        FROM resp_outcome WHERE usable AND n_results > 0) u
),
resp_bars AS (
  SELECT response_id, ticker AS exchange_symbol, timespan, result_index,
         CAST(json_extract(item, '$.t') AS BIGINT) AS t,
         CAST(round(CAST(json_extract(item, '$.v') AS DOUBLE)) AS BIGINT) AS trading_volume,
         CAST(json_extract(item, '$.vw') AS DOUBLE) AS volume_weighted_average_price,
         CAST(json_extract(item, '$.o') AS DOUBLE) AS open_price,
         CAST(json_extract(item, '$.c') AS DOUBLE) AS close_price,
         CAST(json_extract(item, '$.h') AS DOUBLE) AS highest_price,
         CAST(json_extract(item, '$.l') AS DOUBLE) AS lowest_price,
         CAST(json_extract(item, '$.n') AS BIGINT) AS number_of_transactions
  FROM resp_items
),
