-- Each pair's totals per running week.
-- uses: batch_lines
SELECT customer_id, product_id, (floor((purchase_date::DATE - DATE '2024-01-01') / 7) + 1)::INT AS week,
       count(*) AS n_lines, sum(items)::BIGINT AS items, max(purchase_date) AS last_purchase
FROM batch_lines
GROUP BY 1, 2, 3
