-- Each batch's bought pairs against its predictions.
-- uses: batch_pairs
SELECT *, coalesce(hits / nullif(predictions, 0), 0) AS precision, hits / bought_pairs AS recall
FROM (
    SELECT batch_date, count(*) AS bought_pairs,
           (SELECT count(*) FROM past_predictions p WHERE p.batch_date = b.batch_date) AS predictions,
           count(probability) AS hits
    FROM batch_pairs b LEFT JOIN past_predictions USING (batch_date, customer_id, product_id)
    GROUP BY batch_date
)
