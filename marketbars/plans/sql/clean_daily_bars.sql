WITH
-- use: trades
done AS (SELECT 1)
SELECT TIMESTAMP '2024-07-01 00:00:00' AS aud_ins_dttm, exchange_symbol, event_date,
       trading_volume, volume_weighted_average_price, open_price, close_price,
       highest_price, lowest_price, number_of_transactions
FROM daily
