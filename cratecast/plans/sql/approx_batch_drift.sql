-- The distance between each batch's sales and the history's in five features.
WITH dates AS (
    SELECT DISTINCT batch_date FROM purchase_batches
), sales AS (
    SELECT DISTINCT *
    FROM (SELECT 1 AS baseline, 0 AS recent, * FROM dates, purchases UNION ALL SELECT 0, 1, * FROM purchase_batches)
    WHERE COLUMNS(*) IS NOT NULL AND items > 0
), described AS (
    SELECT batch_date, baseline, recent, items, x, y, num_deliver_per_week, size
    FROM sales
    LEFT JOIN (SELECT DISTINCT * FROM outlets) USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM products) USING (product_id)
), steps AS (
    SELECT batch_date, feature, sum(baseline) OVER whole AS n, sum(recent) OVER whole AS m,
           sum(baseline) OVER (whole ORDER BY v) AS baseline_upto, sum(recent) OVER (whole ORDER BY v) AS recent_upto
    FROM described UNPIVOT (v FOR feature IN (items, x, y, num_deliver_per_week, size))
    WINDOW whole AS (PARTITION BY batch_date, feature)
)
SELECT batch_date, feature, coalesce(max(n), 0)::BIGINT AS n_baseline, coalesce(max(m), 0)::BIGINT AS n_batch,
       max(abs(baseline_upto / n - recent_upto / m)) FILTER (n > 30 AND m > 30) AS statistic
FROM dates
CROSS JOIN (VALUES ('items'), ('x'), ('y'), ('num_deliver_per_week'), ('size')) names(feature)
LEFT JOIN steps USING (batch_date, feature)
GROUP BY batch_date, feature
