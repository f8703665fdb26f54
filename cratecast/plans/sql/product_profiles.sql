-- Each product's volume, reach and active weeks. Near-halves are snapped to halves before rounding.
SELECT product_id, coalesce(round_even(round(sum(items) * 100, 7), 0) / 100, 0) AS total_sold,
       round_even(round(avg(items) * 100, 7), 0) / 100 AS avg_per_transaction,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT date_trunc('week', purchase_date)) AS active_weeks
FROM purchases
WHERE product_id IS NOT NULL
GROUP BY product_id
