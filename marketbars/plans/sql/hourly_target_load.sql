WITH
-- use: responses
fold_target AS (
  SELECT * RENAME (event_datetime AS event_date) FROM intraday_history
),
latest AS (
  SELECT response_id, range_to FROM resp_outcome WHERE usable AND timespan = 'hour'
  QUALIFY row_number() OVER (PARTITION BY ticker, range_to ORDER BY requested_at DESC, response_id DESC) = 1
),
fold_staging AS (
  SELECT CAST(range_to + 1 AS TIMESTAMP) AS aud_ins_dttm, exchange_symbol,
         TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(t) AS event_date, trading_volume,
         volume_weighted_average_price, open_price, close_price, highest_price, lowest_price,
         number_of_transactions, range_to AS run_date
  FROM resp_bars JOIN latest USING (response_id)
),
-- use: fold
done AS (SELECT 1)
SELECT aud_ins_dttm, exchange_symbol, event_date AS event_datetime, trading_volume,
       volume_weighted_average_price, open_price, close_price, highest_price, lowest_price,
       number_of_transactions
FROM fold_result
