-- Each customer's volume, spread, range and active weeks. Near-halves are snapped to halves before rounding.
WITH numbered AS (
    SELECT *, CASE WHEN purchase_date IS NOT NULL
                   THEN dense_rank() OVER (ORDER BY date_trunc('week', purchase_date) NULLS LAST) END AS week_no
    FROM purchases
)
SELECT customer_id,
       coalesce(round_even(round(sum(items) * 100, 7), 0) / 100, 0) AS total_items,
       coalesce(round_even(round(avg(items) * 100, 7), 0) / 100, 0) AS avg_items,
       coalesce(round_even(round(stddev_samp(items) * 100, 7), 0) / 100, 0) AS std_items,
       count(DISTINCT product_id) AS unique_products, count(DISTINCT week_no) AS active_weeks,
       coalesce(min(week_no), 0)::INT AS first_week, coalesce(max(week_no), 0)::INT AS last_week
FROM numbered
WHERE customer_id IS NOT NULL
GROUP BY customer_id
