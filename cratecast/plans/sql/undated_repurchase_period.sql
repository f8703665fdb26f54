-- Seven times the mean step in week between a product's lines.
-- uses: undated_lines
SELECT product_id, count(*) AS n_lines, coalesce(7 * avg(step), 7) AS avg_time_between_sales
FROM (SELECT product_id, week - lag(week) OVER (PARTITION BY product_id ORDER BY week) AS step FROM undated_lines)
GROUP BY product_id
