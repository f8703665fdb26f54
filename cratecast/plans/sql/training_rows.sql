-- The processed rows of the training weeks, with their statistics.
-- uses: build_processed_dataset, training_weeks, train_customer_stats, train_product_stats
SELECT *
FROM build_processed_dataset
JOIN training_weeks USING (week)
LEFT JOIN train_customer_stats USING (customer_id)
LEFT JOIN train_product_stats USING (product_id)
