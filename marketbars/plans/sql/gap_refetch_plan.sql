WITH
-- use: configs
-- use: watched
stored AS (
  SELECT DISTINCT exchange_symbol AS ticker, event_date AS day FROM bar_history
  WHERE exchange_symbol IN (SELECT ticker FROM watched) AND event_date IS NOT NULL
),
days AS (
  SELECT ticker, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM stored GROUP BY ticker
),
trading AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY day) AS nth FROM days
  WHERE starts_with(ticker, 'X:')
     OR (dayofweek(day) NOT IN (0, 6) AND day NOT IN (DATE '2024-01-15', DATE '2024-02-19', DATE '2024-03-29',
                                                      DATE '2024-05-27', DATE '2024-06-19'))
),
missing AS (
  SELECT *, nth - row_number() OVER (PARTITION BY ticker ORDER BY day) AS gap
  FROM trading ANTI JOIN stored USING (ticker, day)
)
SELECT ticker, 'day' AS timespan, min(day) AS range_from, max(day) AS range_to, count(*) AS missing_days,
       '/v2/aggs/ticker/' || ticker || '/range/1/day/' || min(day) || '/' || max(day) AS path
FROM missing GROUP BY ticker, gap
