WITH
-- use: merge_one
done AS (SELECT 1)
SELECT * EXCLUDE (updated) FROM tgt_after WHERE updated
