WITH
-- use: responses
latest AS (
  SELECT response_id, range_to FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, range_to
                                 ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM resp_outcome WHERE usable AND timespan = 'day') t
  WHERE rn = 1
),
fold_target AS (SELECT * FROM bar_history),
fold_staging AS (
  SELECT CAST(l.range_to + INTERVAL 1 DAY AS TIMESTAMP) AS aud_ins_dttm, b.exchange_symbol,
         CAST(DATE '1970-01-01' + CAST(floor(b.t / 86400000) AS INTEGER) AS DATE) AS event_date,
         b.trading_volume, b.volume_weighted_average_price, b.open_price, b.close_price,
         b.highest_price, b.lowest_price, b.number_of_transactions, l.range_to AS run_date
  FROM resp_bars b JOIN latest l USING (response_id)
),
-- use: fold
done AS (SELECT 1)
SELECT * FROM fold_result
