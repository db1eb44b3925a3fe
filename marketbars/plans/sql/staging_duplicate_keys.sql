SELECT exchange_symbol, event_date, count(*) AS rows,
       count(DISTINCT close_price) AS distinct_closes
FROM bar_batches
WHERE run_date = DATE '2024-06-24' AND exchange_symbol IS NOT NULL AND event_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
