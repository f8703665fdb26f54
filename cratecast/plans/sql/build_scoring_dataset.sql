-- Every customer with every product for the coming week; gaps take the whole grid's median or commonest value.
-- uses: build_processed_dataset, last_pair_features
WITH grid AS MATERIALIZED (
    SELECT *
    FROM (SELECT DISTINCT customer_id, customer_type, y, x, num_deliver_per_week, custom_zone
          FROM build_processed_dataset)
    CROSS JOIN (SELECT DISTINCT product_id, brand, category, sub_category, segment, package, size
                FROM build_processed_dataset)
), counted AS (
    SELECT name, value, count(*) AS n,
           CASE WHEN name IN ('num_deliver_per_week', 'custom_zone') THEN try_cast(value AS BIGINT) END AS number
    FROM (SELECT COLUMNS(* EXCLUDE (customer_id, product_id, y, x, size))::VARCHAR FROM grid)
        UNPIVOT (value FOR name IN (COLUMNS(*)))
    GROUP BY name, value
), commonest AS (
    SELECT map(list(name), list(value)) AS usual
    FROM (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, number, value) = 1)
)
SELECT customer_id, product_id, (SELECT max(week) + 1 FROM build_processed_dataset) AS week,
       coalesce(last_items_last_week, 0) AS items_last_week, coalesce(recent_lag_mean, 0) AS items_roll4_mean,
       coalesce(customer_type, usual['customer_type']) AS customer_type,
       coalesce(y, (SELECT median(y) FROM grid)) AS y,
       coalesce(x, (SELECT median(x) FROM grid)) AS x,
       coalesce(num_deliver_per_week, usual['num_deliver_per_week']::INT) AS num_deliver_per_week,
       coalesce(custom_zone, usual['custom_zone']::BIGINT) AS custom_zone,
       coalesce(brand, usual['brand']) AS brand,
       coalesce(category, usual['category']) AS category,
       coalesce(sub_category, usual['sub_category']) AS sub_category,
       coalesce(segment, usual['segment']) AS segment,
       coalesce(package, usual['package']) AS package,
       coalesce(size, (SELECT median(size) FROM grid)) AS size
FROM grid LEFT JOIN last_pair_features USING (customer_id, product_id) CROSS JOIN commonest
