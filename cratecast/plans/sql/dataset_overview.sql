-- The data's sizes in one row.
-- uses: clean_purchases
SELECT *, coalesce(n_lines / nullif(listed_customers * listed_products, 0), 0) AS density
FROM (
    SELECT count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
           count(DISTINCT customer_id) AS buying_customers, count(DISTINCT product_id) AS sold_products,
           count(DISTINCT (customer_id, product_id)) AS bought_pairs,
           min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
           (SELECT count(DISTINCT customer_id) FROM outlets) AS listed_customers,
           (SELECT count(DISTINCT product_id) FROM products) AS listed_products
    FROM clean_purchases
)
