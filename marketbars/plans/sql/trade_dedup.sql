WITH
-- use: trades
done AS (SELECT 1)
SELECT trade_id, exchange_symbol, ts, price, size, venue, conditions, received_at FROM dedup
