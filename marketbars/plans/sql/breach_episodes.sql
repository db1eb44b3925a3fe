WITH
-- use: configs
fold_target AS (SELECT * FROM bar_history),
fold_staging AS (
  SELECT aud_ins_dttm, exchange_symbol, event_date, trading_volume,
         volume_weighted_average_price, open_price, close_price, highest_price, lowest_price,
         number_of_transactions, run_date
  FROM bar_batches
),
-- use: fold
closes AS (
  SELECT exchange_symbol, event_date, min(close_price) AS close_price FROM fold_result
  WHERE exchange_symbol IS NOT NULL AND event_date IS NOT NULL
    AND close_price IS NOT NULL AND NOT isnan(close_price)
  GROUP BY ALL
),
watched AS (
  SELECT t.config_id, c.*, c.close_price <= t.min_price AS low,
         row_number() OVER (PARTITION BY t.config_id, exchange_symbol ORDER BY event_date) AS nth
  FROM closes c JOIN cfg_th t USING (exchange_symbol) WHERE t.min_price IS NOT NULL
),
episodes AS (  -- within an episode the place among all days and among the low days rise together
  SELECT config_id, exchange_symbol, min(event_date) AS first_date, max(event_date) AS last_date,
         count(*) AS days, min(close_price) AS lowest_close
  FROM (SELECT *, nth - row_number() OVER (PARTITION BY config_id, exchange_symbol ORDER BY event_date) AS spell
        FROM watched WHERE low) l
  GROUP BY config_id, exchange_symbol, spell
)
SELECT e.*, (SELECT min(c.event_date) FROM closes c
             WHERE c.exchange_symbol = e.exchange_symbol AND c.event_date > e.last_date) AS recovered_on
FROM episodes e
