WITH
-- use: responses
day AS (SELECT * FROM resp_outcome WHERE timespan = 'day')
SELECT range_to, count(DISTINCT ticker) AS requests,
       count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'empty') AS empty,
       count(*) FILTER (WHERE outcome = 'rate_limited') AS rate_limited,
       count(*) FILTER (WHERE outcome = 'http_error') AS http_error,
       count(*) FILTER (WHERE outcome = 'request_error') AS request_error,
       CAST(coalesce(sum(n_results) FILTER (WHERE outcome = 'ok'), 0) AS BIGINT) AS bars,
       CASE WHEN count(*) FILTER (WHERE outcome IN ('ok', 'empty')) = 0
            THEN 'failed' ELSE 'success' END AS status
FROM day GROUP BY range_to
