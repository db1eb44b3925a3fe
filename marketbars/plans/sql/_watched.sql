watched AS (
  SELECT DISTINCT json_extract_string(arr, pos - 1) AS ticker
  FROM (SELECT arr, unnest(range(1, CAST(json_array_length(arr) AS BIGINT) + 1)) AS pos
        FROM (SELECT json_extract(doc, '$.stocks') AS arr FROM cfg_latest
              WHERE json_type(doc, '$.stocks') = 'ARRAY') a) s
  WHERE json_type(arr -> (pos - 1)) = 'VARCHAR'
),
