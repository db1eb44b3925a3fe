WITH
fold_target AS (
  SELECT aud_ins_dttm, exchange_symbol, event_datetime AS event_date, trading_volume,
         volume_weighted_average_price, open_price, close_price, highest_price, lowest_price,
         number_of_transactions
  FROM intraday_batches WHERE false
),
fold_staging AS (
  SELECT aud_ins_dttm, exchange_symbol, event_datetime AS event_date, trading_volume,
         volume_weighted_average_price, open_price, close_price, highest_price, lowest_price,
         number_of_transactions, run_date
  FROM intraday_batches
),
-- use: fold
done AS (SELECT 1)
SELECT aud_ins_dttm, exchange_symbol, event_date AS event_datetime, trading_volume,
       volume_weighted_average_price, open_price, close_price, highest_price, lowest_price,
       number_of_transactions
FROM fold_result
