WITH
-- use: configs
-- use: alerts
done AS (SELECT 1)
SELECT config_id, event_date, exchange_symbol, close_price, status, position,
       CAST(rank() OVER (PARTITION BY config_id ORDER BY position, event_date) AS INTEGER)
         AS alert_rank
FROM alerts_run
