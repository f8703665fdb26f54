-- The leak-free cells as they stand after each delivery: 0 is the history alone, then one batch after another.
WITH sent AS (
    SELECT 0 AS delivery, * FROM purchases
    UNION ALL
    SELECT dense_rank() OVER (ORDER BY batch_date), * EXCLUDE (batch_date) FROM purchase_batches
), known AS (
    SELECT DISTINCT d.delivery, s.* EXCLUDE (delivery)
    FROM (SELECT DISTINCT delivery FROM sent) d JOIN sent s ON s.delivery <= d.delivery
), totals AS (
    SELECT delivery, customer_id, product_id,
           (floor((purchase_date::DATE - DATE '2024-01-01') / 7) + 1)::INT AS week,
           sum(trunc(items))::BIGINT AS items
    FROM known
    WHERE COLUMNS(*) IS NOT NULL AND items > 0
    GROUP BY ALL
)
SELECT delivery, customer_id, product_id, week, items,
       coalesce(max(items) OVER (pair RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS items_last_week,
       avg(items) OVER (pair RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING) AS items_roll4_mean,
       (items IS NOT NULL)::INT AS label
FROM (SELECT DISTINCT delivery, customer_id, product_id FROM totals)
JOIN (SELECT DISTINCT delivery, week FROM totals) USING (delivery)
LEFT JOIN totals USING (delivery, customer_id, product_id, week)
WINDOW pair AS (PARTITION BY delivery, customer_id, product_id ORDER BY week)
