fold_keyed AS (
  SELECT exchange_symbol, event_date, run_date, count(*) AS cnt,
         any_value({'trading_volume': trading_volume,
                    'volume_weighted_average_price': volume_weighted_average_price,
                    'open_price': open_price, 'close_price': close_price,
                    'highest_price': highest_price, 'lowest_price': lowest_price,
                    'number_of_transactions': number_of_transactions}) AS m
  FROM fold_staging WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL
  GROUP BY ALL
),
fold_held AS (
  SELECT exchange_symbol, event_date, count(*) AS h FROM fold_target
  WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
),
fold_dec AS (
  SELECT *, CASE WHEN h = 0 AND run_date = first_run THEN 'insert'
                 WHEN cnt = 1 THEN 'update' ELSE 'reject' END AS kind
  FROM (SELECT k.*, coalesce(hd.h, 0) AS h,
               min(k.run_date) OVER (PARTITION BY k.exchange_symbol, k.event_date) AS first_run
        FROM fold_keyed k LEFT JOIN fold_held hd USING (exchange_symbol, event_date)) d
),
fold_upd AS (
  SELECT exchange_symbol, event_date, arg_max(m, run_date) AS m
  FROM fold_dec WHERE kind = 'update' GROUP BY ALL
),
fold_result AS (
  SELECT t.aud_ins_dttm, t.exchange_symbol, t.event_date,
         CASE WHEN u.m IS NULL THEN t.trading_volume ELSE u.m.trading_volume END AS trading_volume,
         CASE WHEN u.m IS NULL THEN t.volume_weighted_average_price
              ELSE u.m.volume_weighted_average_price END AS volume_weighted_average_price,
         CASE WHEN u.m IS NULL THEN t.open_price ELSE u.m.open_price END AS open_price,
         CASE WHEN u.m IS NULL THEN t.close_price ELSE u.m.close_price END AS close_price,
         CASE WHEN u.m IS NULL THEN t.highest_price ELSE u.m.highest_price END AS highest_price,
         CASE WHEN u.m IS NULL THEN t.lowest_price ELSE u.m.lowest_price END AS lowest_price,
         CASE WHEN u.m IS NULL THEN t.number_of_transactions
              ELSE u.m.number_of_transactions END AS number_of_transactions
  FROM fold_target t LEFT JOIN fold_upd u
    ON t.exchange_symbol = u.exchange_symbol AND t.event_date = u.event_date
  UNION ALL
  SELECT s.aud_ins_dttm, s.exchange_symbol, s.event_date,
         CASE WHEN u.m IS NULL THEN s.trading_volume ELSE u.m.trading_volume END,
         CASE WHEN u.m IS NULL THEN s.volume_weighted_average_price
              ELSE u.m.volume_weighted_average_price END,
         CASE WHEN u.m IS NULL THEN s.open_price ELSE u.m.open_price END,
         CASE WHEN u.m IS NULL THEN s.close_price ELSE u.m.close_price END,
         CASE WHEN u.m IS NULL THEN s.highest_price ELSE u.m.highest_price END,
         CASE WHEN u.m IS NULL THEN s.lowest_price ELSE u.m.lowest_price END,
         CASE WHEN u.m IS NULL THEN s.number_of_transactions ELSE u.m.number_of_transactions END
  FROM fold_staging s
  JOIN fold_dec d ON d.exchange_symbol = s.exchange_symbol AND d.event_date = s.event_date
                 AND d.run_date = s.run_date AND d.kind = 'insert'
  LEFT JOIN fold_upd u ON u.exchange_symbol = s.exchange_symbol AND u.event_date = s.event_date
  UNION ALL
  SELECT aud_ins_dttm, exchange_symbol, event_date, trading_volume,
         volume_weighted_average_price, open_price, close_price, highest_price, lowest_price,
         number_of_transactions
  FROM fold_staging WHERE exchange_symbol IS NULL OR event_date IS NULL
),
fold_runs AS (
  SELECT r.run_date, r.batch_rows, r.orphans + coalesce(d.ins, 0) AS inserted,
         coalesce(d.upd, 0) AS updated, coalesce(d.rej, 0) AS rejected
  FROM (SELECT run_date, count(*) AS batch_rows,
               count(*) FILTER (WHERE exchange_symbol IS NULL OR event_date IS NULL) AS orphans
        FROM fold_staging GROUP BY run_date) r
  LEFT JOIN (
    SELECT run_date,
           sum(CASE WHEN kind = 'insert' THEN cnt ELSE 0 END) AS ins,
           sum(CASE WHEN kind = 'update' THEN CASE WHEN h > 0 THEN h ELSE n0 END ELSE 0 END) AS upd,
           sum(CASE WHEN kind = 'reject' THEN cnt ELSE 0 END) AS rej
    FROM (SELECT *, max(CASE WHEN kind = 'insert' THEN cnt END)
                      OVER (PARTITION BY exchange_symbol, event_date) AS n0 FROM fold_dec) x
    GROUP BY run_date) d USING (run_date)
),
