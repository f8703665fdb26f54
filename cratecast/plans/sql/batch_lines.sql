-- The distinct clean lines of all batches.
SELECT * REPLACE (trunc(items)::BIGINT AS items)
FROM (SELECT DISTINCT * EXCLUDE (batch_date) FROM purchase_batches WHERE COLUMNS(*) IS NOT NULL AND items > 0)
