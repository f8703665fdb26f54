-- The ten categories with the best precision per week.
-- uses: prediction_outcomes
SELECT *, (row_number() OVER (PARTITION BY batch_date ORDER BY precision DESC, category))::INT AS position
FROM (
    SELECT batch_date, category, count(*) AS recommended, sum(hit)::BIGINT AS hits, sum(hit) / count(*) AS precision
    FROM prediction_outcomes JOIN (SELECT DISTINCT * FROM products) USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY batch_date, category
)
QUALIFY position <= 10
