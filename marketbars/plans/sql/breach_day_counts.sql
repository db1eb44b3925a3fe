WITH
-- use: configs
-- use: alerts
done AS (SELECT 1)
SELECT config_id, exchange_symbol, count(DISTINCT event_date) AS breach_days,
       min(event_date) AS first_breach, max(event_date) AS last_breach,
       min(close_price) AS min_close
FROM alerts_all GROUP BY config_id, exchange_symbol
