WITH
-- use: configs
done AS (SELECT 1)
SELECT config_id, config_name,
       CASE WHEN json_type(doc, '$.send_to') = 'ARRAY'
            THEN array_to_string(CAST(json_extract(doc, '$.send_to') AS VARCHAR[]), ', ') END
         AS recipients
FROM cfg_latest
