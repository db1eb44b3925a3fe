WITH
-- use: responses
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, timespan, multiplier, range_from, range_to
                               ORDER BY requested_at DESC, response_id DESC) AS rn
  FROM resp_outcome WHERE usable
)
SELECT ticker, timespan, multiplier, range_from, range_to, response_id, requested_at
FROM ranked WHERE rn = 1
