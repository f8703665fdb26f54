-- The clean lines of both layouts in one schema.
-- uses: clean_purchases, undated_lines
SELECT 'dated' AS layout, customer_id, product_id, order_id::VARCHAR AS order_id, purchase_date, week, items
FROM clean_purchases
UNION ALL
SELECT 'undated', customer_id, product_id, order_id, NULL, week, items FROM undated_lines
