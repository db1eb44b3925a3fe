WITH
fold_target AS (SELECT * FROM bar_history WHERE false),
fold_staging AS (
  SELECT aud_ins_dttm, exchange_symbol, event_date, trading_volume,
         volume_weighted_average_price, open_price, close_price, highest_price, lowest_price,
         number_of_transactions, run_date
  FROM bar_batches WHERE run_date >= DATE '2024-06-01'
),
-- use: fold
done AS (SELECT 1)
SELECT * FROM fold_result
