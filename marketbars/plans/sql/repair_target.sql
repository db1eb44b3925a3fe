WITH keyed AS (
  SELECT *, min(aud_ins_dttm) OVER k AS first_stamp, max(aud_ins_dttm) OVER k AS last_stamp
  FROM bar_history WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL
  WINDOW k AS (PARTITION BY exchange_symbol, event_date)
),
latest AS (
  SELECT DISTINCT first_stamp AS aud_ins_dttm, exchange_symbol, event_date, trading_volume,
         volume_weighted_average_price, open_price, close_price, highest_price, lowest_price,
         number_of_transactions
  FROM keyed WHERE aud_ins_dttm = last_stamp
),
ambiguous AS (
  SELECT exchange_symbol, event_date FROM latest GROUP BY ALL HAVING count(*) > 1
)
SELECT * FROM latest ANTI JOIN ambiguous USING (exchange_symbol, event_date)
UNION ALL
SELECT aud_ins_dttm, exchange_symbol, event_date, trading_volume, volume_weighted_average_price,
       open_price, close_price, highest_price, lowest_price, number_of_transactions
FROM keyed SEMI JOIN ambiguous USING (exchange_symbol, event_date)
