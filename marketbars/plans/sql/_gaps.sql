stored AS (
  SELECT DISTINCT exchange_symbol, event_date FROM bar_history
  WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL
),
spans AS (SELECT exchange_symbol, min(event_date) AS lo, max(event_date) AS hi
          FROM stored GROUP BY 1),
days AS (
  SELECT exchange_symbol, CAST(d AS DATE) AS missing_date
  FROM spans, LATERAL (SELECT unnest(generate_series(lo + INTERVAL 1 DAY, hi - INTERVAL 1 DAY,
                                                     INTERVAL 1 DAY)) AS d)
  WHERE hi - lo >= 2
),
gaps AS (
  SELECT exchange_symbol, missing_date FROM days
  WHERE (starts_with(exchange_symbol, 'X:')
         OR (dayofweek(missing_date) NOT IN (0, 6)
             AND missing_date NOT IN (DATE '2024-01-15', DATE '2024-02-19', DATE '2024-03-29',
                                      DATE '2024-05-27', DATE '2024-06-19')))
    AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.exchange_symbol = days.exchange_symbol
                                              AND s.event_date = days.missing_date)
),
