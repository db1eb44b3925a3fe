WITH
-- use: responses
done AS (SELECT 1)
SELECT TIMESTAMP '2024-07-01 00:00:00' AS aud_ins_dttm, exchange_symbol,
       CAST(DATE '1970-01-01' + CAST(floor(t / 86400000) AS INTEGER) AS DATE) AS event_date,
       trading_volume, volume_weighted_average_price, open_price, close_price,
       highest_price, lowest_price, number_of_transactions, response_id, result_index
FROM resp_bars WHERE timespan = 'day'
