-- Each customer's five most probable products per week.
SELECT *, (row_number() OVER (PARTITION BY batch_date, customer_id ORDER BY probability DESC, product_id))::INT
              AS position
FROM past_predictions
QUALIFY position <= 5
