-- The one-hot slots of the categorical features.
-- uses: training_rows
WITH observed(place, feature, number, value) AS (
    SELECT 1, 'custom_zone', custom_zone, custom_zone::VARCHAR FROM training_rows
    UNION ALL SELECT 2, 'customer_type', NULL, customer_type FROM training_rows
    UNION ALL SELECT 3, 'brand', NULL, brand FROM training_rows
    UNION ALL SELECT 4, 'category', NULL, category FROM training_rows
    UNION ALL SELECT 5, 'sub_category', NULL, sub_category FROM training_rows
    UNION ALL SELECT 6, 'segment', NULL, segment FROM training_rows
    UNION ALL SELECT 7, 'package', NULL, package FROM training_rows
    UNION ALL SELECT 8, 'week', week, week::VARCHAR FROM training_rows
)
SELECT feature, value, train_rows,
       row_number() OVER (PARTITION BY feature ORDER BY train_rows DESC, number, value) = 1 AS is_default,
       (row_number() OVER (ORDER BY place, number, value) - 1)::INT AS slot
FROM (SELECT *, count(*) AS train_rows FROM observed WHERE value IS NOT NULL GROUP BY ALL)
