SELECT * FROM bar_history
WHERE event_date BETWEEN DATE '2024-06-16' AND DATE '2024-06-24' OR event_date IS NULL
