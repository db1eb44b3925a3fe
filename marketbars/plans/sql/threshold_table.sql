WITH
-- use: configs
done AS (SELECT 1)
SELECT config_id, position, exchange_symbol, min_price, max_price FROM cfg_th_all
