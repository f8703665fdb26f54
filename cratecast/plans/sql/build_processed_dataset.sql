-- The weekly panel with outlet and product attributes.
-- uses: weekly_panel, outlet_zones
SELECT customer_id, product_id, row_no, week, purchase_date, items_last_week, items_roll4_mean,
       customer_type, y, x, num_deliver_per_week, custom_zone,
       brand, category, sub_category, segment, package, size, label
FROM weekly_panel
LEFT JOIN outlet_zones USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM products WHERE COLUMNS(*) IS NOT NULL) USING (product_id)
