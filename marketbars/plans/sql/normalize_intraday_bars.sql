WITH
-- use: responses
done AS (SELECT 1)
SELECT TIMESTAMP '2024-07-01 00:00:00' AS aud_ins_dttm, exchange_symbol,
       TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(t) AS event_datetime,
       trading_volume, volume_weighted_average_price, open_price, close_price,
       highest_price, lowest_price, number_of_transactions, response_id, result_index
FROM resp_bars WHERE timespan IN ('hour', 'minute')
