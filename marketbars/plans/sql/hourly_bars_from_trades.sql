WITH
-- use: trades
done AS (SELECT 1)
SELECT TIMESTAMP '2024-07-01 00:00:00' AS aud_ins_dttm, exchange_symbol,
       date_trunc('hour', ts) AS event_datetime,
       CAST(sum(size) AS BIGINT) AS trading_volume,
       sum(price * size) / sum(size) AS volume_weighted_average_price,
       arg_min(price, (ts, trade_id, price)) AS open_price,
       arg_max(price, (ts, trade_id, price)) AS close_price,
       max(price) AS highest_price, min(price) AS lowest_price,
       count(*) AS number_of_transactions
FROM valid GROUP BY 2, 3
