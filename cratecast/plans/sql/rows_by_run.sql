-- The line panel, in weeks counted on past the year's end, as each batch's run sees it.
WITH runs AS (
    SELECT DISTINCT batch_date AS run_date FROM purchase_batches
), known AS (
    SELECT run_date, purchases.* FROM runs, purchases
    UNION
    SELECT run_date, b.* EXCLUDE (batch_date) FROM runs JOIN purchase_batches b ON batch_date <= run_date
), sales AS (
    SELECT * REPLACE (trunc(items)::BIGINT AS items), (floor((purchase_date::DATE - DATE '2024-01-01') / 7) + 1)::INT AS week
    FROM known
    WHERE COLUMNS(*) IS NOT NULL AND items > 0
)
SELECT run_date, customer_id, product_id, row_number() OVER pair AS row_no, week,
       coalesce(lag(items) OVER pair, 0) AS items_last_week,
       avg(items) OVER (pair ROWS 3 PRECEDING) AS items_roll4_mean,
       (order_id IS NOT NULL)::INT AS label
FROM (SELECT DISTINCT run_date, customer_id, product_id FROM sales)
JOIN (SELECT DISTINCT run_date, week FROM sales) USING (run_date)
LEFT JOIN sales USING (run_date, customer_id, product_id, week)
WINDOW pair AS (PARTITION BY run_date, customer_id, product_id ORDER BY week, purchase_date, order_id, items)
