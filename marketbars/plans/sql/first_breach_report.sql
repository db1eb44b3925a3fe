WITH
-- use: configs
-- use: alerts
last_run AS (
  SELECT config_id, exchange_symbol, event_date, max(run_date) AS last_run
  FROM alerts_all GROUP BY ALL
)
SELECT a.config_id, a.exchange_symbol, a.event_date, min(a.run_date) AS first_run_date,
       count(DISTINCT a.run_date) AS runs,
       CASE WHEN bool_or(a.run_date = l.last_run AND a.status = 'Por encima del límite')
            THEN 'Por encima del límite' ELSE 'Por debajo del límite' END AS last_status
FROM alerts_all a JOIN last_run l USING (config_id, exchange_symbol, event_date)
GROUP BY a.config_id, a.exchange_symbol, a.event_date
