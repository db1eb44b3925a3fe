dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id
                                 ORDER BY received_at DESC, price DESC NULLS LAST,
                                          size DESC NULLS LAST,
                                          conditions DESC NULLS LAST, venue DESC NULLS LAST) AS rn
    FROM trade_prints) t
  WHERE rn = 1
),
valid AS (
  SELECT * FROM dedup
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL AND size > 0
),
daily AS (
  SELECT exchange_symbol, CAST(ts AS DATE) AS event_date,
         CAST(sum(size) AS BIGINT) AS trading_volume,
         sum(price * size) / sum(size) AS volume_weighted_average_price,
         arg_min(price, (ts, trade_id, price)) AS open_price,
         arg_max(price, (ts, trade_id, price)) AS close_price,
         max(price) AS highest_price, min(price) AS lowest_price,
         count(*) AS number_of_transactions
  FROM valid GROUP BY 1, 2
),
