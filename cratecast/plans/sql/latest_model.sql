-- The newest model's nodes, each with the column that it reads and the text that it compares it with, if any.
SELECT *, split_part(feature, '=', 1) AS input,
       CASE WHEN contains(feature, '=') THEN substr(feature, strpos(feature, '=') + 1) END AS wanted
FROM model_nodes
WHERE model_date = (SELECT max(model_date) FROM model_nodes)
