-- The ten busiest customers by two measures.
-- uses: customer_activity
SELECT * FROM (
    SELECT 'transactions' AS ranking,
           (row_number() OVER (ORDER BY total_transactions DESC, customer_id))::INT AS position, *
    FROM customer_activity
    UNION ALL
    SELECT 'weekly_items', (row_number() OVER (ORDER BY avg_items_per_week DESC, customer_id))::INT, *
    FROM customer_activity
)
WHERE position <= 10
