-- The head of each week's list, with probabilities at four decimals.
-- uses: export_recommendations
SELECT batch_date, position::INT AS position, customer_id, product_id, week,
       round_even((probability::VARCHAR::DECIMAL(30, 20) * 10000)::VARCHAR::DOUBLE, 0) / 10000 AS probability
FROM export_recommendations
WHERE position <= 100
