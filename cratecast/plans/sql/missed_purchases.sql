-- Bought pairs that were on no list.
-- uses: batch_pairs
SELECT b.*,
       EXISTS (SELECT 1 FROM past_predictions p WHERE p.batch_date = b.batch_date AND p.customer_id = b.customer_id)
           AS customer_had_list
FROM (SELECT * FROM batch_pairs EXCEPT SELECT batch_date, customer_id, product_id FROM past_predictions) b
