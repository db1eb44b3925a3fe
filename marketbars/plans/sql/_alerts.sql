alerts_all AS (
  SELECT t.config_id, b.event_date, b.exchange_symbol, b.close_price,
         CASE WHEN t.max_price IS NOT NULL AND b.close_price >= t.max_price
              THEN 'Por encima del límite' ELSE 'Por debajo del límite' END AS status,
         b.run_date, t.position
  FROM bar_batches b JOIN cfg_th t ON b.exchange_symbol = t.exchange_symbol
  WHERE b.close_price IS NOT NULL AND NOT isnan(b.close_price)
    AND t.min_price IS NOT NULL AND b.close_price <= t.min_price
),
alerts_run AS (SELECT * FROM alerts_all WHERE run_date = DATE '2024-06-24'),
