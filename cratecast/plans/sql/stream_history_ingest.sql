-- The batch lines that the history lacks.
SELECT * EXCLUDE (batch_date) FROM purchase_batches EXCEPT SELECT * FROM purchases
