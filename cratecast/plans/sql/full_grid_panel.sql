-- The weekly panel of every customer with every product.
-- uses: clean_purchases
SELECT customer_id, product_id, row_number() OVER pair AS row_no, week,
       coalesce(lag(items) OVER pair, 0) AS items_last_week,
       avg(items) OVER (pair ROWS 3 PRECEDING) AS items_roll4_mean,
       (order_id IS NOT NULL)::INT AS label
FROM (SELECT DISTINCT customer_id FROM clean_purchases)
CROSS JOIN (SELECT DISTINCT product_id FROM clean_purchases)
CROSS JOIN (SELECT DISTINCT week FROM clean_purchases)
LEFT JOIN clean_purchases USING (customer_id, product_id, week)
WINDOW pair AS (PARTITION BY customer_id, product_id ORDER BY week, purchase_date, order_id, items)
