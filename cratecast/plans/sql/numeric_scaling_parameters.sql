-- Nulls, median and range of each numeric feature in the training rows.
-- uses: training_rows
SELECT feature, count(*) - count(v) AS imputed_rows, median(v) AS median, min(v) AS min, max(v) AS max
FROM training_rows UNPIVOT INCLUDE NULLS (v FOR feature IN (
    y, x, num_deliver_per_week, items_last_week, items_roll4_mean, size,
    total_transactions, avg_products_per_week, avg_items_per_week, avg_time_between_sales))
GROUP BY feature
