WITH
cutoffs AS (  -- every midnight that some run of some bar sees
  SELECT CAST(d AS TIMESTAMP) AS cutoff
  FROM (SELECT unnest(generate_series(min(CAST(ts AS DATE)) + 1, max(CAST(ts AS DATE)) + 9, INTERVAL 1 DAY)) AS d
        FROM trade_prints) days
  UNION ALL SELECT TIMESTAMP '9999-01-01'
),
known AS (
  SELECT * FROM (
    SELECT cutoff, t.*, row_number() OVER (PARTITION BY cutoff, trade_id ORDER BY received_at DESC,
                                           price DESC NULLS LAST, size DESC NULLS LAST) AS rn
    FROM cutoffs JOIN trade_prints t ON t.received_at < cutoff) s
  WHERE rn = 1 AND price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL AND size > 0
),
bars AS (
  SELECT cutoff, exchange_symbol, CAST(ts AS DATE) AS event_date,
         {'o': arg_min(price, (ts, trade_id, price)), 'c': arg_max(price, (ts, trade_id, price)), 'h': max(price),
          'l': min(price), 'v': sum(size), 'n': count(*)} AS bar
  FROM known GROUP BY ALL
),
final AS (SELECT * FROM bars WHERE cutoff = TIMESTAMP '9999-01-01')
SELECT CAST(k AS INTEGER) AS lookback_days, count(f.exchange_symbol) AS bars,
       count(*) FILTER (f.exchange_symbol IS NOT NULL AND b.bar IS NULL) AS missing_bars,
       count(*) FILTER (b.bar = f.bar) AS settled_bars
FROM (SELECT unnest(range(9)) AS k) runs
LEFT JOIN final f ON true
LEFT JOIN bars b ON b.exchange_symbol = f.exchange_symbol AND b.event_date = f.event_date
                AND b.cutoff = CAST(f.event_date + CAST(k + 1 AS INTEGER) AS TIMESTAMP)
GROUP BY k
