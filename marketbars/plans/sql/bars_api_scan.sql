WITH
-- use: responses
attempts AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, timespan, multiplier, range_from, range_to
                               ORDER BY requested_at, response_id) AS k,
         count(*) OVER (PARTITION BY ticker, timespan, multiplier, range_from, range_to) AS n
  FROM resp_outcome WHERE timespan = 'day'
),
-- attempts go on to the first answer that is not a 429, at most four in all
ends AS (
  SELECT ticker, timespan, multiplier, range_from, range_to,
         least(coalesce(min(k) FILTER (WHERE http_status IS DISTINCT FROM 429), max(n)), 4) AS k
  FROM attempts GROUP BY ALL
)
SELECT a.ticker, a.timespan, a.range_from, a.range_to, CAST(e.k AS INTEGER) AS attempts,
       a.http_status, a.outcome,
       CAST(CASE WHEN a.outcome = 'ok' THEN a.n_results ELSE 0 END AS INTEGER) AS bar_count
FROM ends e JOIN attempts a USING (ticker, timespan, multiplier, range_from, range_to, k)
