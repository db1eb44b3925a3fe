WITH
fold_target AS (SELECT * FROM bar_history),
fold_staging AS (
  SELECT aud_ins_dttm, exchange_symbol, event_date, trading_volume,
         volume_weighted_average_price, open_price, close_price, highest_price, lowest_price,
         number_of_transactions, run_date
  FROM bar_batches
),
-- use: fold
done AS (SELECT 1)
SELECT run_date, 'success' AS status, batch_rows, CAST(inserted AS BIGINT) AS inserted,
       CAST(updated AS BIGINT) AS updated,
       CAST((SELECT count(*) FROM bar_history)
            + coalesce(sum(inserted) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING
                                                          AND 1 PRECEDING), 0)
            - updated AS BIGINT) AS kept,
       CAST(rejected AS BIGINT) AS rejected
FROM fold_runs
