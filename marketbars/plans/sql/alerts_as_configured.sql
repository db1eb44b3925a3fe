WITH
-- use: configs
-- use: responses
latest AS (
  SELECT response_id, range_to FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, range_to
                                 ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM resp_outcome WHERE usable AND timespan = 'day') t
  WHERE rn = 1
),
in_force AS (
  SELECT run_date, config_id FROM (
    SELECT r.run_date, c.config_id, row_number() OVER (PARTITION BY r.run_date, c.config_name
                                                       ORDER BY c.updated_at DESC, c.config_id DESC) AS rn
    FROM (SELECT DISTINCT range_to AS run_date FROM api_responses WHERE timespan = 'day') r
    JOIN cfg c ON c.is_object AND c.updated_at <= r.run_date + INTERVAL 1 DAY) v
  WHERE rn = 1
)
SELECT f.run_date, f.config_id,
       CAST(DATE '1970-01-01' + CAST(floor(b.t / 86400000) AS INTEGER) AS DATE) AS event_date,
       b.exchange_symbol, b.close_price,
       CASE WHEN t.max_price IS NOT NULL AND b.close_price >= t.max_price
            THEN 'Por encima del límite' ELSE 'Por debajo del límite' END AS status
FROM resp_bars b JOIN latest l USING (response_id)
JOIN in_force f ON f.run_date = l.range_to
JOIN cfg_th_all t ON t.config_id = f.config_id AND t.exchange_symbol = b.exchange_symbol
WHERE b.close_price IS NOT NULL AND NOT isnan(b.close_price)
  AND t.min_price IS NOT NULL AND b.close_price <= t.min_price
