-- The weekly panel of the undated lines.
-- uses: undated_lines
SELECT customer_id, product_id, row_number() OVER pair AS row_no, week, order_id, items,
       coalesce(lag(items) OVER pair, 0) AS items_last_week,
       avg(items) OVER (pair ROWS 3 PRECEDING) AS items_roll4_mean,
       (order_id IS NOT NULL)::INT AS label
FROM (SELECT DISTINCT customer_id, product_id FROM undated_lines)
CROSS JOIN (SELECT DISTINCT week FROM undated_lines)
LEFT JOIN undated_lines USING (customer_id, product_id, week)
WINDOW pair AS (PARTITION BY customer_id, product_id ORDER BY week, order_id, items)
