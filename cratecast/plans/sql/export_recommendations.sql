-- Each week's positive predictions with their place in its list.
SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY probability DESC, customer_id, product_id) AS position
FROM past_predictions
WHERE probability > 0.5
