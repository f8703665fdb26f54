-- Attribute values ranked by their rows.
WITH observed(attribute, text_value, sub_value, number_value) AS (
    SELECT 'customer_type', customer_type, NULL::VARCHAR, NULL::DOUBLE FROM outlets
    UNION ALL SELECT 'num_deliver_per_week', NULL, NULL, num_deliver_per_week FROM outlets
    UNION ALL SELECT 'brand', brand, NULL, NULL FROM products
    UNION ALL SELECT 'segment', segment, NULL, NULL FROM products
    UNION ALL SELECT 'package', package, NULL, NULL FROM products
    UNION ALL SELECT 'size', NULL, NULL, size FROM products
    UNION ALL SELECT 'category', category, sub_category, NULL FROM products WHERE sub_category IS NOT NULL
), counted AS (
    SELECT *, count(*) AS n_rows FROM observed WHERE text_value IS NOT NULL OR number_value IS NOT NULL GROUP BY ALL
)
SELECT attribute,
       (row_number() OVER (PARTITION BY attribute ORDER BY n_rows DESC, text_value, sub_value, number_value))::INT
           AS position,
       text_value, sub_value, number_value, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY attribute) AS share
FROM counted
