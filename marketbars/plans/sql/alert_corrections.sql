WITH
-- use: configs
states AS (
  SELECT b.run_date, t.config_id, b.exchange_symbol, b.event_date, min(b.close_price) AS close_price,
         min(b.close_price) <= any_value(t.min_price) AS alerts
  FROM bar_batches b JOIN cfg_th t USING (exchange_symbol)
  WHERE t.min_price IS NOT NULL AND b.close_price IS NOT NULL AND NOT isnan(b.close_price)
  GROUP BY b.run_date, t.config_id, b.exchange_symbol, b.event_date
),
compared AS (
  SELECT *, lag(close_price) OVER k AS previous_close, coalesce(lag(alerts) OVER k, false) AS alerted
  FROM states WINDOW k AS (PARTITION BY config_id, exchange_symbol, event_date ORDER BY run_date)
)
SELECT run_date, config_id, exchange_symbol, event_date,
       CASE WHEN alerts THEN 'new' ELSE 'withdrawn' END AS change, close_price, previous_close
FROM compared WHERE alerts <> alerted
