WITH
-- use: merge_one
done AS (SELECT 1)
SELECT * FROM stg_new
