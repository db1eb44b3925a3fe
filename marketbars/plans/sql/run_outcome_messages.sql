WITH
-- use: configs
-- use: responses
runs AS (
  SELECT range_to AS run_date, count(DISTINCT ticker) AS requests,
         CASE WHEN count(*) FILTER (WHERE outcome IN ('ok', 'empty')) = 0
              THEN 'failed' ELSE 'success' END AS status
  FROM resp_outcome WHERE timespan = 'day' GROUP BY range_to
)
SELECT run_date, config_id, 'status' AS kind, status,
       CASE WHEN json_type(doc, '$.send_to') = 'ARRAY'
            THEN array_to_string(CAST(json_extract(doc, '$.send_to') AS VARCHAR[]), ', ') END AS recipients,
       CASE status WHEN 'success' THEN 'Estado del Proceso ETL: Exito'
                   ELSE 'Error inesperado en el Proceso ETL' END AS subject,
       CASE status WHEN 'success' THEN 'El job termino con exito'
                   ELSE 'Se encontró un error inesperado: none of ' || requests || ' requests was answered' END AS body
FROM runs, cfg_latest
