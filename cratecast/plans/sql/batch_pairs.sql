-- The distinct pairs named in each batch.
SELECT DISTINCT batch_date, customer_id, product_id
FROM purchase_batches
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
