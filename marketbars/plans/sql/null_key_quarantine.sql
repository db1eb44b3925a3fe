SELECT *, 'history' AS source, CAST(NULL AS DATE) AS run_date FROM bar_history
WHERE exchange_symbol IS NULL OR event_date IS NULL
UNION ALL
SELECT * EXCLUDE (run_date), 'batch' AS source, run_date FROM bar_batches
WHERE exchange_symbol IS NULL OR event_date IS NULL
