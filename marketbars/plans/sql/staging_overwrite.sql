SELECT * EXCLUDE (run_date) FROM bar_batches WHERE run_date = DATE '2024-06-24'
