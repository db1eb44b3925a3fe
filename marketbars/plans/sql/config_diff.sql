WITH
-- use: configs
-- use: stocks
pairs AS (
  SELECT * FROM (
    SELECT config_id, lag(config_id) OVER (PARTITION BY config_name
                                          ORDER BY updated_at, config_id) AS previous_config_id
    FROM cfg WHERE is_object) p
  WHERE previous_config_id IS NOT NULL
),
sym AS (SELECT DISTINCT config_id, symbol FROM cfg_symbols),
bounds AS (
  SELECT config_id, exchange_symbol,
         CASE WHEN (entry -> '$.min') IS NULL THEN NULL
              WHEN json_type(entry, '$.min') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN 'number:' || CAST(CAST((entry -> '$.min') AS DOUBLE) AS VARCHAR)
              ELSE json_type(entry, '$.min') || ':' || CAST((entry -> '$.min') AS VARCHAR) END AS lo,
         CASE WHEN (entry -> '$.max') IS NULL THEN NULL
              WHEN json_type(entry, '$.max') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN 'number:' || CAST(CAST((entry -> '$.max') AS DOUBLE) AS VARCHAR)
              ELSE json_type(entry, '$.max') || ':' || CAST((entry -> '$.max') AS VARCHAR) END AS hi
  FROM cfg_entries
),
changes AS (
  SELECT p.config_id, p.previous_config_id, s.symbol AS exchange_symbol, 'added' AS change
  FROM pairs p JOIN sym s ON s.config_id = p.config_id
  WHERE NOT EXISTS (SELECT 1 FROM sym q WHERE q.config_id = p.previous_config_id
                                         AND q.symbol = s.symbol)
  UNION ALL
  SELECT p.config_id, p.previous_config_id, q.symbol, 'dropped'
  FROM pairs p JOIN sym q ON q.config_id = p.previous_config_id
  WHERE NOT EXISTS (SELECT 1 FROM sym s WHERE s.config_id = p.config_id AND s.symbol = q.symbol)
  UNION ALL
  SELECT p.config_id, p.previous_config_id, b.exchange_symbol, 'bounds_changed'
  FROM pairs p JOIN bounds b ON b.config_id = p.config_id
  JOIN bounds a ON a.config_id = p.previous_config_id AND a.exchange_symbol = b.exchange_symbol
  WHERE b.lo IS DISTINCT FROM a.lo OR b.hi IS DISTINCT FROM a.hi
)
SELECT DISTINCT config_id, previous_config_id, exchange_symbol, change FROM changes
