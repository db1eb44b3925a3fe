WITH stored AS (
  SELECT exchange_symbol, event_datetime FROM intraday_history
  UNION SELECT exchange_symbol, event_datetime FROM intraday_batches
),
spans AS (
  SELECT exchange_symbol, min(event_datetime) AS lo, max(event_datetime) AS hi FROM stored
  WHERE exchange_symbol IS NOT NULL AND event_datetime IS NOT NULL GROUP BY 1
),
hours AS (
  SELECT exchange_symbol, lo, hi, unnest(generate_series(date_trunc('hour', lo), hi, INTERVAL 1 HOUR)) AS missing_hour
  FROM spans
)
SELECT exchange_symbol, missing_hour FROM hours
WHERE missing_hour > lo AND missing_hour < hi AND hour(missing_hour) BETWEEN 14 AND 20
  AND (starts_with(exchange_symbol, 'X:')
       OR (dayofweek(missing_hour) NOT IN (0, 6)
           AND CAST(missing_hour AS DATE) NOT IN (DATE '2024-01-15', DATE '2024-02-19', DATE '2024-03-29',
                                                  DATE '2024-05-27', DATE '2024-06-19')))
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.exchange_symbol = hours.exchange_symbol
                                           AND s.event_datetime = hours.missing_hour)
