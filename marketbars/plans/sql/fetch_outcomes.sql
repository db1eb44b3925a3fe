WITH
-- use: responses
done AS (SELECT 1)
SELECT response_id, ticker, timespan, range_from, range_to, http_status, outcome,
       CAST(CASE WHEN outcome = 'ok' THEN n_results ELSE 0 END AS INTEGER) AS bar_count
FROM resp_outcome
