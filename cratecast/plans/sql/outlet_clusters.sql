-- Density clusters from all pairs of rows, for outlets with 'filled' and with only 'plausible' coordinates.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, row_number() OVER () AS point
    FROM (
        SELECT 'filled' AS variant, * REPLACE (
                   coalesce(y, (SELECT median(y) FROM outlets)) AS y,
                   coalesce(x, (SELECT median(x) FROM outlets)) AS x)
        FROM outlets
        UNION ALL
        SELECT 'plausible', * FROM outlets WHERE x < -50 AND y IS NOT NULL
    )
), near AS MATERIALIZED (
    SELECT a.point, b.point AS other
    FROM points a JOIN points b
      ON a.variant = b.variant AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.01
), core AS MATERIALIZED (
    SELECT * FROM points WHERE point IN (SELECT point FROM near GROUP BY point HAVING count(*) >= 10)
), reach(variant, point, source) AS (
    SELECT variant, point, customer_id FROM core
    UNION
    SELECT r.variant, c.point, r.source
    FROM reach r JOIN near n ON n.point = r.point JOIN core c ON c.point = n.other
    WHERE r.source < c.customer_id
), zones AS (
    SELECT point, dense_rank() OVER (PARTITION BY variant ORDER BY min(source)) - 1 AS zone_no
    FROM reach
    GROUP BY variant, point
)
SELECT p.*, p.point IN (SELECT point FROM core) AS is_core,
       coalesce((SELECT min(zone_no) FROM near n JOIN zones z ON z.point = n.other WHERE n.point = p.point), -1)
           AS custom_zone
FROM points p
