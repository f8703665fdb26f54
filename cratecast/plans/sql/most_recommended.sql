-- The five customers and five products with the most recommendations per week.
-- uses: export_recommendations
SELECT batch_date, entity,
       (row_number() OVER (PARTITION BY batch_date, entity ORDER BY recommendations DESC, entity_id))::INT AS position,
       entity_id, recommendations
FROM (
    SELECT batch_date, 'customer' AS entity, customer_id AS entity_id, count(*) AS recommendations
    FROM export_recommendations GROUP BY ALL
    UNION ALL
    SELECT batch_date, 'product', product_id, count(*) FROM export_recommendations GROUP BY ALL
)
QUALIFY position <= 5
