-- Customer activity in the training weeks.
-- uses: clean_purchases, training_weeks
SELECT customer_id, count(*) AS total_transactions, sum(items) / count(DISTINCT week) AS avg_items_per_week,
       count(*) / count(DISTINCT week) AS avg_products_per_week
FROM clean_purchases JOIN training_weeks USING (week)
GROUP BY customer_id
