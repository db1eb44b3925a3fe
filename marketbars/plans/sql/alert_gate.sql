WITH
-- use: configs
-- use: alerts
done AS (SELECT 1)
SELECT DATE '2024-06-24' AS run_date, config_id, count(*) AS alert_count
FROM alerts_run GROUP BY config_id
