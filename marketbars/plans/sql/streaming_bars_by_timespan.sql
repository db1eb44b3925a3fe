WITH
-- use: trades
spans AS (SELECT unnest(['minute', 'hour', 'day']) AS timespan)
SELECT timespan, exchange_symbol, CAST(date_trunc(timespan, ts) AS TIMESTAMP) AS period_start,
       CAST(sum(size) AS BIGINT) AS trading_volume,
       sum(price * size) / sum(size) AS volume_weighted_average_price,
       arg_min(price, (ts, trade_id, price)) AS open_price,
       arg_max(price, (ts, trade_id, price)) AS close_price,
       max(price) AS highest_price, min(price) AS lowest_price,
       count(*) AS number_of_transactions
FROM valid CROSS JOIN spans GROUP BY 1, 2, 3
