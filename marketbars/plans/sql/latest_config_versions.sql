WITH
-- use: configs
counts AS (SELECT config_name, count(*) AS versions FROM watch_configs GROUP BY config_name)
SELECT l.config_name, l.config_id, w.updated_at, c.versions
FROM cfg_latest l JOIN watch_configs w USING (config_id) JOIN counts c ON c.config_name = l.config_name
