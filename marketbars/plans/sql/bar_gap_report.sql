WITH
-- use: gaps
done AS (SELECT 1)
SELECT exchange_symbol, missing_date FROM gaps
