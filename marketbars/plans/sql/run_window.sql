SELECT run_date, CAST(run_date - INTERVAL 8 DAY AS DATE) AS window_from, run_date AS window_to,
       strftime(run_date - INTERVAL 8 DAY, '%Y-%m-%d') AS from_text,
       strftime(run_date, '%Y-%m-%d') AS to_text
FROM (SELECT DISTINCT run_date FROM bar_batches) r
