WITH
-- use: responses
latest AS (
  SELECT response_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY requested_at DESC, response_id DESC) rn
    FROM resp_outcome WHERE usable AND timespan = 'day' AND range_to = DATE '2024-06-24') t
  WHERE rn = 1
),
stg AS (
  SELECT TIMESTAMP '2024-06-25 00:00:00' AS aud_ins_dttm, exchange_symbol,
         CAST(DATE '1970-01-01' + CAST(floor(t / 86400000) AS INTEGER) AS DATE) AS event_date,
         trading_volume, volume_weighted_average_price, open_price, close_price,
         highest_price, lowest_price, number_of_transactions
  FROM resp_bars WHERE response_id IN (SELECT response_id FROM latest)
),
-- use: merge_one_body
done AS (SELECT 1)
SELECT * EXCLUDE (updated) FROM tgt_after
UNION ALL
SELECT * FROM stg_new
