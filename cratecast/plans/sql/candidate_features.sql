-- The known inputs of each candidate, one row per column: a number or a text.
-- uses: build_scoring_dataset, train_customer_stats, train_product_stats
WITH candidates AS (
    SELECT * FROM build_scoring_dataset
    LEFT JOIN train_customer_stats USING (customer_id)
    LEFT JOIN train_product_stats USING (product_id)
)
SELECT customer_id, product_id, input, number, NULL AS word
FROM candidates UNPIVOT (number FOR input IN (
    items_last_week, items_roll4_mean, y, x, num_deliver_per_week, size,
    total_transactions, avg_products_per_week, avg_items_per_week, avg_time_between_sales))
UNION ALL
SELECT customer_id, product_id, input, NULL, word
FROM candidates UNPIVOT (word FOR input IN (customer_type, brand, category, sub_category, segment, package))
