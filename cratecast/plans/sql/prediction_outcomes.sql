-- Each prediction with whether its pair was bought.
-- uses: batch_pairs
SELECT p.*, (b.batch_date IS NOT NULL)::INT AS hit, (probability > 0.5)::INT AS predicted
FROM past_predictions p LEFT JOIN batch_pairs b USING (batch_date, customer_id, product_id)
