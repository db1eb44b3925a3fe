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
hourly AS (SELECT * FROM fold_result)
SELECT min(aud_ins_dttm) AS aud_ins_dttm, exchange_symbol, CAST(event_date AS DATE) AS event_date,
       CAST(sum(trading_volume) AS BIGINT) AS trading_volume,
       sum(CASE WHEN volume_weighted_average_price IS NOT NULL AND trading_volume IS NOT NULL
                THEN volume_weighted_average_price * trading_volume END)
         / nullif(sum(CASE WHEN volume_weighted_average_price IS NOT NULL
                             AND trading_volume IS NOT NULL
                           THEN trading_volume END), 0) AS volume_weighted_average_price,
       arg_min_null(open_price, event_date) AS open_price,
       arg_max_null(close_price, event_date) AS close_price,
       max(highest_price) AS highest_price, min(lowest_price) AS lowest_price,
       CAST(sum(number_of_transactions) AS BIGINT) AS number_of_transactions
FROM hourly GROUP BY exchange_symbol, CAST(event_date AS DATE)
