-- The seconds between a product's consecutive sales.
-- uses: clean_purchases
SELECT product_id, row_number() OVER sales AS sale_no, customer_id, order_id, purchase_date,
       (epoch_us(purchase_date) - epoch_us(lag(purchase_date) OVER sales)) / 1e6 AS gap_seconds
FROM clean_purchases
WINDOW sales AS (PARTITION BY product_id ORDER BY purchase_date, order_id, customer_id)
