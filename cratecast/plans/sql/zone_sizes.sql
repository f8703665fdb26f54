-- Size and centre of the zones of plausibly placed outlets.
-- uses: outlet_clusters
SELECT custom_zone, count(*) AS n_rows, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (is_core) AS core_rows, avg(x) AS mean_x, avg(y) AS mean_y
FROM outlet_clusters
WHERE variant = 'plausible'
GROUP BY custom_zone
