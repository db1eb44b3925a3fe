WITH
-- use: responses
per_request AS (
  SELECT range_to,
         arg_min_null(http_status, (requested_at, response_id)) AS first_status,
         bool_or(coalesce(http_status = 200 AND is_object, false)) AS any_success
  FROM resp_outcome WHERE timespan = 'day'
  GROUP BY ticker, timespan, multiplier, range_from, range_to
)
SELECT range_to, count(*) AS requests,
       count(*) FILTER (WHERE first_status = 429) AS first_rate_limited,
       count(*) FILTER (WHERE first_status = 429 AND any_success) AS recovered,
       count(*) FILTER (WHERE first_status = 429)
         - count(*) FILTER (WHERE first_status = 429 AND any_success) AS unrecovered
FROM per_request GROUP BY range_to
