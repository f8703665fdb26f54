-- Pairs of outlets within 0.01 degrees.
WITH points AS (SELECT DISTINCT customer_id, x, y FROM outlets)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM points a JOIN points b ON a.customer_id < b.customer_id
WHERE distance <= 0.01
