WITH per_trade AS (
  SELECT exchange_symbol, CAST(ts AS DATE) AS trade_date, trade_id,
         min(received_at) AS first_received, min(ts) AS ts
  FROM trade_prints GROUP BY 1, 2, 3
)
SELECT exchange_symbol, trade_date, count(*) AS prints,
       count(*) FILTER (WHERE CAST(first_received AS DATE) > trade_date) AS late_prints,
       max(epoch_us(first_received) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM per_trade GROUP BY 1, 2
