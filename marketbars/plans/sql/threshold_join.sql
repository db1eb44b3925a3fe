WITH
-- use: configs
batch AS (SELECT * FROM bar_batches WHERE run_date = DATE '2024-06-24')
SELECT t.config_id, t.position, b.event_date, b.exchange_symbol, b.close_price,
       t.min_price, t.max_price
FROM batch b JOIN cfg_th t ON b.exchange_symbol = t.exchange_symbol
