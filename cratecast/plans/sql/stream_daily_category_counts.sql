-- Lines and items per day and category.
-- uses: batch_lines
SELECT purchase_date::DATE AS purchase_day, coalesce(category, 'Unknown') AS category, count(*) AS n_lines,
       sum(items)::BIGINT AS items
FROM batch_lines LEFT JOIN (SELECT DISTINCT * FROM products) USING (product_id)
GROUP BY 1, 2
