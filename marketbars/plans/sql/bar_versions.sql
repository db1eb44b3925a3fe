WITH
midnights AS (
  SELECT CAST(d AS DATE) AS midnight
  FROM (SELECT unnest(generate_series(CAST(min(received_at) AS DATE) + 1, CAST(max(received_at) AS DATE) + 1,
                                      INTERVAL 1 DAY)) AS d FROM trade_prints) days
),
known AS (
  SELECT * FROM (
    SELECT midnight, t.*, row_number() OVER (PARTITION BY midnight, trade_id ORDER BY received_at DESC,
                                             price DESC NULLS LAST, size DESC NULLS LAST) AS rn
    FROM midnights JOIN trade_prints t ON t.received_at < midnight) s
  WHERE rn = 1 AND price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL AND size > 0
),
bars AS (
  SELECT midnight, exchange_symbol, CAST(ts AS DATE) AS event_date,
         CAST(sum(size) AS BIGINT) AS trading_volume,
         sum(price * size) / sum(size) AS volume_weighted_average_price,
         arg_min(price, (ts, trade_id, price)) AS open_price,
         arg_max(price, (ts, trade_id, price)) AS close_price,
         max(price) AS highest_price, min(price) AS lowest_price, count(*) AS number_of_transactions
  FROM known GROUP BY ALL
),
compared AS (
  SELECT *, coalesce(lag(midnight) OVER k = midnight - 1
                     AND lag((trading_volume, open_price, close_price, highest_price, lowest_price,
                              number_of_transactions)) OVER k
                         = (trading_volume, open_price, close_price, highest_price, lowest_price,
                            number_of_transactions)
                     AND abs(lag(volume_weighted_average_price) OVER k - volume_weighted_average_price)
                         <= 1e-9 * volume_weighted_average_price, false) AS same
  FROM bars WINDOW k AS (PARTITION BY exchange_symbol, event_date ORDER BY midnight)
),
numbered AS (
  SELECT *, count(*) FILTER (NOT same) OVER (PARTITION BY exchange_symbol, event_date ORDER BY midnight) AS version
  FROM compared
)
SELECT exchange_symbol, event_date, min(midnight) AS known_from,
       CASE WHEN max(midnight) < (SELECT max(midnight) FROM midnights) THEN max(midnight) + 1 END AS known_until,
       arg_min(trading_volume, midnight) AS trading_volume,
       arg_min(volume_weighted_average_price, midnight) AS volume_weighted_average_price,
       arg_min(open_price, midnight) AS open_price, arg_min(close_price, midnight) AS close_price,
       arg_min(highest_price, midnight) AS highest_price, arg_min(lowest_price, midnight) AS lowest_price,
       arg_min(number_of_transactions, midnight) AS number_of_transactions
FROM numbered GROUP BY exchange_symbol, event_date, version
