-- The cells after all batches that differ from those of the history alone.
-- uses: cells_by_delivery, leak_free_cells
SELECT changed.*, CASE WHEN earlier.label IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM (
    SELECT * EXCLUDE (delivery) FROM cells_by_delivery
    WHERE delivery = (SELECT count(DISTINCT batch_date) FROM purchase_batches)
    EXCEPT
    SELECT * FROM leak_free_cells
) changed
LEFT JOIN leak_free_cells earlier USING (customer_id, product_id, week)
