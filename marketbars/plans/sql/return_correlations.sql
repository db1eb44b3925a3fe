WITH latest AS (
  SELECT DISTINCT exchange_symbol, event_date, trading_volume, volume_weighted_average_price, open_price,
         close_price, highest_price, lowest_price, number_of_transactions
  FROM (SELECT *, max(aud_ins_dttm) OVER (PARTITION BY exchange_symbol, event_date) AS last_stamp FROM bar_history)
  WHERE aud_ins_dttm = last_stamp AND exchange_symbol IS NOT NULL AND event_date IS NOT NULL
),
closes AS (
  SELECT exchange_symbol AS symbol, event_date, any_value(close_price) AS price FROM latest
  GROUP BY ALL HAVING count(*) = 1 AND price > 0 AND isfinite(price)
),
steps AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
         ln(a.price / lag(a.price) OVER common) AS move_a, ln(b.price / lag(b.price) OVER common) AS move_b
  FROM closes a JOIN closes b ON a.event_date = b.event_date AND a.symbol < b.symbol
  WINDOW common AS (PARTITION BY a.symbol, b.symbol ORDER BY a.event_date)
)
SELECT symbol_a, symbol_b, count(move_a) AS returns,
       CASE WHEN min(move_a) < max(move_a) AND min(move_b) < max(move_b) THEN corr(move_a, move_b) END AS correlation
FROM steps GROUP BY ALL HAVING count(*) >= 3
