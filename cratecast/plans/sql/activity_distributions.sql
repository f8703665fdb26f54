-- Summaries of seven series of activity.
-- uses: calendar_counts, customer_activity, product_repurchase_period
WITH observed(series, v) AS (
    SELECT 'lines_per_' || grain, n_lines::DOUBLE FROM calendar_counts
    UNION ALL SELECT 'lines_per_customer', total_transactions FROM customer_activity
    UNION ALL SELECT 'avg_items_per_week', avg_items_per_week FROM customer_activity
    UNION ALL SELECT 'avg_products_per_week', avg_products_per_week FROM customer_activity
    UNION ALL SELECT 'avg_time_between_sales', avg_time_between_sales FROM product_repurchase_period
)
SELECT series, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, median(v) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (VALUES ('lines_per_day'), ('lines_per_week'), ('lines_per_month'), ('lines_per_customer'),
             ('avg_items_per_week'), ('avg_products_per_week'), ('avg_time_between_sales')) names(series)
LEFT JOIN observed USING (series)
GROUP BY series
