SELECT exchange_symbol, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS period_start,
       CAST(sum(size) AS BIGINT) AS trading_volume,
       sum(price * size) / sum(size) AS volume_weighted_average_price,
       arg_min(price, (ts, trade_id, price)) AS open_price,
       arg_max(price, (ts, trade_id, price)) AS close_price,
       max(price) AS highest_price, min(price) AS lowest_price,
       count(*) AS number_of_transactions
FROM trade_prints
WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL AND size > 0
GROUP BY 1, 2
