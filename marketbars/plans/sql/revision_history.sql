WITH keyed AS (
  SELECT * FROM bar_batches WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL
),
per_run AS (
  SELECT exchange_symbol, event_date, run_date, count(*) AS n, any_value(close_price) AS c
  FROM keyed GROUP BY 1, 2, 3
),
ends AS (
  SELECT exchange_symbol, event_date, count(*) AS runs,
         arg_min_null(CASE WHEN n = 1 THEN c END, run_date) AS first_close,
         arg_max_null(CASE WHEN n = 1 THEN c END, run_date) AS last_close
  FROM per_run GROUP BY 1, 2
),
vers AS (
  SELECT exchange_symbol, event_date,
         count(DISTINCT (trading_volume, volume_weighted_average_price, open_price, close_price,
                         highest_price, lowest_price, number_of_transactions)) AS versions
  FROM keyed GROUP BY 1, 2
)
SELECT e.exchange_symbol, e.event_date, e.runs, v.versions, e.first_close, e.last_close
FROM ends e JOIN vers v USING (exchange_symbol, event_date)
