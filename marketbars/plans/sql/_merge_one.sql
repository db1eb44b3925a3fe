stg AS (SELECT * EXCLUDE (run_date) FROM bar_batches WHERE run_date = DATE '2024-06-24'),
tgt AS (SELECT * FROM bar_history),
stg_keys AS (
  SELECT exchange_symbol, event_date, count(*) AS cnt,
         any_value(trading_volume) AS trading_volume,
         any_value(volume_weighted_average_price) AS volume_weighted_average_price,
         any_value(open_price) AS open_price, any_value(close_price) AS close_price,
         any_value(highest_price) AS highest_price, any_value(lowest_price) AS lowest_price,
         any_value(number_of_transactions) AS number_of_transactions
  FROM stg WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2
),
single AS (SELECT * FROM stg_keys WHERE cnt = 1),
tgt_keys AS (
  SELECT DISTINCT exchange_symbol, event_date FROM tgt
  WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL
),
tgt_after AS (
  SELECT t.aud_ins_dttm, t.exchange_symbol, t.event_date,
         CASE WHEN s.cnt IS NULL THEN t.trading_volume ELSE s.trading_volume END AS trading_volume,
         CASE WHEN s.cnt IS NULL THEN t.volume_weighted_average_price
              ELSE s.volume_weighted_average_price END AS volume_weighted_average_price,
         CASE WHEN s.cnt IS NULL THEN t.open_price ELSE s.open_price END AS open_price,
         CASE WHEN s.cnt IS NULL THEN t.close_price ELSE s.close_price END AS close_price,
         CASE WHEN s.cnt IS NULL THEN t.highest_price ELSE s.highest_price END AS highest_price,
         CASE WHEN s.cnt IS NULL THEN t.lowest_price ELSE s.lowest_price END AS lowest_price,
         CASE WHEN s.cnt IS NULL THEN t.number_of_transactions
              ELSE s.number_of_transactions END AS number_of_transactions,
         s.cnt IS NOT NULL AS updated
  FROM tgt t LEFT JOIN single s
    ON t.exchange_symbol = s.exchange_symbol AND t.event_date = s.event_date
),
stg_new AS (
  SELECT s.* FROM stg s
  WHERE NOT EXISTS (SELECT 1 FROM tgt_keys k
                    WHERE k.exchange_symbol = s.exchange_symbol AND k.event_date = s.event_date)
),
