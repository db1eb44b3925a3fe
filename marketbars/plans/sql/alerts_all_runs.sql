WITH
-- use: configs
-- use: alerts
done AS (SELECT 1)
SELECT config_id, event_date, exchange_symbol, close_price, status, run_date FROM alerts_all
