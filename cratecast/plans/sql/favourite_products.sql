-- Each customer's ten products with the most rows.
SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY n_rows DESC, product_id))::INT AS position
FROM (
    SELECT customer_id, product_id, count(*) AS n_rows
    FROM purchases
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
