WITH
-- use: merge_one
rejects AS (
  SELECT s.event_date FROM stg s
  JOIN stg_keys k ON k.exchange_symbol = s.exchange_symbol AND k.event_date = s.event_date
  JOIN tgt_keys t ON t.exchange_symbol = s.exchange_symbol AND t.event_date = s.event_date
  WHERE k.cnt > 1
),
parts AS (
  SELECT event_date, CAST(updated AS INTEGER) AS updated, 0 AS inserted,
         1 - CAST(updated AS INTEGER) AS kept, 0 AS rejected FROM tgt_after
  UNION ALL SELECT event_date, 0, 1, 0, 0 FROM stg_new
  UNION ALL SELECT event_date, 0, 0, 0, 1 FROM rejects
)
SELECT event_date, CAST(sum(updated) AS BIGINT) AS updated, CAST(sum(inserted) AS BIGINT) AS inserted,
       CAST(sum(kept) AS BIGINT) AS kept, CAST(sum(rejected) AS BIGINT) AS rejected
FROM parts GROUP BY event_date
