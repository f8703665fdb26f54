-- Each customer's lines, and its items and lines per active week.
-- uses: clean_purchases
SELECT customer_id, count(*) AS total_transactions, sum(items) / count(DISTINCT week) AS avg_items_per_week,
       count(*) / count(DISTINCT week) AS avg_products_per_week
FROM clean_purchases
GROUP BY customer_id
