-- Every distinct line of the history and the batches.
SELECT * FROM purchases UNION SELECT * EXCLUDE (batch_date) FROM purchase_batches
