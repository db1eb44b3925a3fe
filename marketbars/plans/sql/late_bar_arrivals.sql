SELECT exchange_symbol, event_date, min(run_date) AS first_run_date,
       CAST(min(run_date) - event_date AS INTEGER) AS lag_days,
       count(DISTINCT run_date) AS runs
FROM bar_batches WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL
GROUP BY 1, 2
