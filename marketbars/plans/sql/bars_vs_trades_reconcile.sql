WITH
-- use: trades
hist AS (
  SELECT exchange_symbol, event_date, any_value(close_price) AS history_close,
         any_value(trading_volume) AS history_volume
  FROM bar_history WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) = 1
)
SELECT h.exchange_symbol, h.event_date, h.history_close, d.close_price AS trades_close,
       h.history_volume, d.trading_volume AS trades_volume,
       CASE WHEN h.history_close IS NULL OR isnan(h.history_close) OR d.close_price IS NULL
                 OR isnan(d.close_price) THEN NULL
            ELSE abs(h.history_close - d.close_price) / d.close_price END AS close_gap
FROM hist h JOIN daily d USING (exchange_symbol, event_date)
