WITH
-- use: responses
per_request AS (
  SELECT ticker, timespan, multiplier, range_from, range_to,
         count(DISTINCT response_id) AS attempts,
         bool_or(coalesce(http_status = 200 AND is_object, false)) AS any_success,
         arg_max_null(http_status, (requested_at, response_id)) AS last_status
  FROM resp_outcome GROUP BY ALL
)
SELECT ticker, timespan, multiplier, range_from, range_to, attempts, last_status
FROM per_request WHERE NOT any_success
