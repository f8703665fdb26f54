-- Distinct complete sales with whole items and their calendar week.
SELECT customer_id, product_id, order_id, purchase_date, trunc(items)::BIGINT AS items, payment,
       (CASE WHEN purchase_date > TIMESTAMP '2024-12-29' THEN 53 ELSE weekofyear(purchase_date) END)::INT AS week
FROM (SELECT DISTINCT * FROM purchases WHERE COLUMNS(*) IS NOT NULL AND items > 0)
