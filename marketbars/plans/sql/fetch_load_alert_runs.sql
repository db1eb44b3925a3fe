WITH
-- use: configs
-- use: watched
-- use: responses
requests AS (
  SELECT run_date, ticker FROM watched,
         (SELECT DISTINCT range_to AS run_date FROM api_responses WHERE timespan = 'day') r
),
answers AS (
  SELECT o.*, run_date, row_number() OVER w AS attempts,
         coalesce(sum(CASE WHEN http_status IS DISTINCT FROM 429 THEN 1 ELSE 0 END) OVER (
           PARTITION BY run_date, o.ticker ORDER BY requested_at, response_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ended_before
  FROM resp_outcome o JOIN requests q ON q.ticker = o.ticker AND o.range_to = q.run_date
  WHERE timespan = 'day' AND multiplier = 1 AND range_from = run_date - 8
  WINDOW w AS (PARTITION BY run_date, o.ticker ORDER BY requested_at, response_id)
),
final AS (
  SELECT * FROM answers WHERE ended_before = 0
  QUALIFY row_number() OVER (PARTITION BY run_date, ticker ORDER BY attempts DESC) = 1
),
fold_target AS (SELECT * FROM bar_history),
fold_staging AS (
  SELECT CAST(run_date + 1 AS TIMESTAMP) AS aud_ins_dttm, exchange_symbol,
         CAST(TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(t) AS DATE) AS event_date, trading_volume,
         volume_weighted_average_price, open_price, close_price, highest_price, lowest_price,
         number_of_transactions, run_date
  FROM resp_bars JOIN (SELECT response_id, run_date FROM final WHERE usable) f USING (response_id)
),
-- use: fold
changes AS (
  SELECT run_date, exchange_symbol AS ticker, sum(CASE WHEN kind = 'insert' THEN cnt ELSE 0 END) AS inserted,
         sum(CASE WHEN kind = 'update' THEN CASE WHEN h > 0 THEN h ELSE n0 END ELSE 0 END) AS updated
  FROM (SELECT *, max(CASE WHEN kind = 'insert' THEN cnt END) OVER (PARTITION BY exchange_symbol, event_date) AS n0
        FROM fold_dec) d
  GROUP BY ALL
),
undated AS (
  SELECT run_date, exchange_symbol AS ticker, count(*) AS n FROM fold_staging WHERE event_date IS NULL GROUP BY ALL
),
raised AS (
  SELECT run_date, exchange_symbol AS ticker, count(*) AS alerts
  FROM fold_staging JOIN cfg_th USING (exchange_symbol)
  WHERE close_price <= min_price AND NOT isnan(close_price) GROUP BY ALL
)
SELECT run_date, ticker, CAST(coalesce(attempts, 0) AS INTEGER) AS attempts,
       coalesce(outcome, 'request_error') AS outcome,
       CAST(CASE WHEN outcome = 'ok' THEN n_results ELSE 0 END AS INTEGER) AS bar_count,
       CAST(coalesce(c.inserted, 0) + coalesce(u.n, 0) AS BIGINT) AS inserted,
       CAST(coalesce(c.updated, 0) AS BIGINT) AS updated, coalesce(alerts, 0) AS alerts
FROM requests LEFT JOIN final USING (run_date, ticker) LEFT JOIN changes c USING (run_date, ticker)
     LEFT JOIN undated u USING (run_date, ticker) LEFT JOIN raised USING (run_date, ticker)
