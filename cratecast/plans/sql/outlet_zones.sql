-- The distinct complete outlets with their zone.
-- uses: outlet_clusters
SELECT DISTINCT * EXCLUDE (variant, point, is_core)
FROM outlet_clusters
WHERE variant = 'filled' AND COLUMNS(*) IS NOT NULL
