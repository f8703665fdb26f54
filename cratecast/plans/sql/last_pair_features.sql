-- Each pair's last known history values.
-- uses: weekly_panel
SELECT customer_id, product_id,
       arg_max(purchase_date, row_no) FILTER (purchase_date IS NOT NULL) AS last_purchase_date,
       arg_max(items_last_week, row_no) AS last_items_last_week,
       arg_max(items_roll4_mean, row_no) FILTER (items_roll4_mean IS NOT NULL) AS last_items_roll4_mean,
       avg(items_last_week) FILTER (row_no > pair_rows - 4) AS recent_lag_mean
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, product_id) AS pair_rows FROM weekly_panel)
GROUP BY customer_id, product_id
