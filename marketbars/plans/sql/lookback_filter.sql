WITH
-- use: configs
-- use: watched
done AS (SELECT 1)
SELECT aud_ins_dttm, exchange_symbol, event_date, trading_volume, volume_weighted_average_price,
       open_price, close_price, highest_price, lowest_price, number_of_transactions
FROM bar_history
WHERE exchange_symbol IN (SELECT ticker FROM watched)
  AND event_date BETWEEN DATE '2024-06-12' AND DATE '2024-06-20'
