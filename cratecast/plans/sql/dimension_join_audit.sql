-- How the clean lines match the outlets and the products.
-- uses: clean_purchases
WITH listed AS (
    SELECT 'outlets' AS name, customer_id AS id,
           region_id IS NOT NULL AND zone_id IS NOT NULL AND customer_type IS NOT NULL
               AND num_deliver_per_week IS NOT NULL AND num_visit_per_week IS NOT NULL AS usable
    FROM outlets
    UNION ALL
    SELECT 'products', product_id,
           (brand || category || sub_category || segment || package) IS NOT NULL AND size IS NOT NULL
    FROM products
), ids AS (
    SELECT name, id, count(*) AS listings, bool_or(usable) AS usable FROM listed GROUP BY name, id
), lines AS (
    SELECT name, id, coalesce(usable, false) AS usable
    FROM (SELECT 'outlets' AS name, customer_id AS id FROM clean_purchases
          UNION ALL SELECT 'products', product_id FROM clean_purchases)
    LEFT JOIN ids USING (name, id)
)
SELECT dimension,
       (SELECT count(*) FROM ids WHERE name = dimension) AS listed_ids,
       (SELECT count(*) FROM ids WHERE name = dimension AND listings > 1) AS repeated_ids,
       (SELECT count(*) FROM ids WHERE name = dimension AND usable) AS usable_ids,
       (SELECT count(DISTINCT id) FROM lines WHERE name = dimension) AS line_ids,
       (SELECT count(DISTINCT id) FROM lines WHERE name = dimension AND NOT usable) AS unmatched_ids,
       (SELECT count(*) FROM lines WHERE name = dimension AND usable) AS matched_lines,
       (SELECT count(*) FROM lines WHERE name = dimension AND NOT usable) AS unmatched_lines
FROM (VALUES ('outlets'), ('products')) d(dimension)
