-- Each product's mean gap between sales in the training weeks.
-- uses: clean_purchases, training_weeks
WITH gaps AS (
    SELECT product_id, order_id,
           epoch_us(purchase_date) - epoch_us(lag(purchase_date) OVER (PARTITION BY product_id ORDER BY purchase_date))
               AS gap
    FROM clean_purchases JOIN training_weeks USING (week)
)
SELECT product_id, count(order_id) AS train_lines, floor(avg(gap) / 86400e6)::BIGINT AS avg_time_between_sales
FROM (SELECT DISTINCT product_id FROM clean_purchases) LEFT JOIN gaps USING (product_id)
GROUP BY product_id
