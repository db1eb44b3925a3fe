cfg_stock_items AS (
  SELECT config_id, pos, json_extract(doc, '$.stocks') -> (pos - 1) AS item
  FROM (SELECT config_id, doc,
               unnest(range(1, CAST(json_array_length(json_extract(doc, '$.stocks')) AS BIGINT)
                               + 1)) AS pos
        FROM cfg WHERE is_object AND json_type(doc, '$.stocks') = 'ARRAY') s
),
cfg_symbols AS (
  SELECT config_id, pos, json_extract_string(item, '$') AS symbol
  FROM cfg_stock_items WHERE json_type(item) = 'VARCHAR'
),
