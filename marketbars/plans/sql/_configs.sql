cfg AS (
  SELECT config_id, config_name, updated_at, doc,
         CASE WHEN coalesce(json_valid(doc), false) THEN json_type(doc) = 'OBJECT' ELSE false END
           AS is_object
  FROM watch_configs
),
cfg_latest AS (
  SELECT config_id, config_name, doc FROM (
    SELECT *, row_number() OVER (PARTITION BY config_name
                                 ORDER BY updated_at DESC, config_id DESC) AS rn
    FROM cfg WHERE is_object) t
  WHERE rn = 1
),
cfg_keys AS (
  SELECT config_id, doc,
         CASE WHEN json_type(doc, '$.thresholds') = 'OBJECT'
              THEN json_keys(doc, '$.thresholds') ELSE [] END AS keys
  FROM cfg WHERE is_object
),
cfg_entries AS (
  SELECT config_id, CAST(pos AS INTEGER) AS position, keys[pos] AS exchange_symbol,
         json_extract(doc, '$.thresholds') -> keys[pos] AS entry
  FROM (SELECT config_id, doc, keys, unnest(range(1, len(keys) + 1)) AS pos FROM cfg_keys) e
),
cfg_th_all AS (
  SELECT config_id, position, exchange_symbol,
         CASE WHEN json_type(entry, '$.min') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(entry, '$.min') AS DOUBLE) END AS min_price,
         CASE WHEN json_type(entry, '$.max') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(entry, '$.max') AS DOUBLE) END AS max_price
  FROM cfg_entries
),
cfg_th AS (
  SELECT t.* FROM cfg_th_all t JOIN cfg_latest l USING (config_id)
),
