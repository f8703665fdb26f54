-- Scores beside buying rates for four attributes.
-- uses: prediction_outcomes
WITH described AS (
    SELECT probability, predicted, hit, region_id::VARCHAR AS region_id, customer_type, package, brand
    FROM prediction_outcomes
    LEFT JOIN (SELECT DISTINCT * FROM outlets) USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM products) USING (product_id)
)
SELECT attribute, coalesce(known, 'Unknown') AS value, count(*) AS scored, avg(probability) AS mean_probability,
       avg(predicted) AS recommended_rate, avg(hit) AS bought_rate
FROM described UNPIVOT INCLUDE NULLS (known FOR attribute IN (region_id, customer_type, package, brand))
GROUP BY 1, 2
