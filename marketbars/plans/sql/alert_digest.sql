WITH
-- use: configs
-- use: alerts
ranked AS (
  SELECT *, rank() OVER (PARTITION BY config_id ORDER BY position, event_date) AS alert_rank
  FROM alerts_run
),
cells AS (
  SELECT config_id, alert_rank, exchange_symbol, close_price,
         '<tr>' || list_aggregate([strftime(event_date, '%Y-%m-%d'), exchange_symbol,
                                   CAST(close_price AS VARCHAR), status]
                                  .list_transform(lambda x: '<td>' || replace(replace(replace(replace(replace(
                                      x, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'),
                                      '''', '&#x27;') || '</td>'), 'string_agg', '')
           || '</tr>' AS html
  FROM ranked
),
bodies AS (
  SELECT config_id, count(*) AS alert_count,
         string_agg(html, '' ORDER BY alert_rank, exchange_symbol, close_price, html) AS rows_html
  FROM cells GROUP BY config_id
),
recips AS (
  SELECT config_id,
         CASE WHEN json_type(doc, '$.send_to') = 'ARRAY'
              THEN array_to_string(CAST(json_extract(doc, '$.send_to') AS VARCHAR[]), ', ') END
           AS recipients
  FROM cfg_latest
)
SELECT DATE '2024-06-24' AS run_date, b.config_id, 'alert' AS kind, r.recipients,
       'ALERTA PICOS DE VALORES' AS subject, b.alert_count,
       '<p>Price alerts: ' || b.alert_count || '</p>'
       || '<table border="1"><thead><tr><th>event_date</th><th>exchange_symbol</th>'
       || '<th>close_price</th><th>status</th></tr></thead><tbody>' || b.rows_html
       || '</tbody></table>' AS body
FROM bodies b LEFT JOIN recips r USING (config_id)
