-- Every candidate walked down every tree, one node at a time.
-- uses: build_scoring_dataset, candidate_features, latest_model
WITH RECURSIVE walk(customer_id, product_id, tree_no, node_no) AS (
    SELECT customer_id, product_id, tree_no, node_no FROM build_scoring_dataset, latest_model WHERE node_no = 0
    UNION ALL
    SELECT customer_id, product_id, tree_no,
           CASE (CASE WHEN wanted IS NULL THEN number ELSE (word = wanted)::INT END) < split_value
                WHEN true THEN yes_node WHEN false THEN no_node ELSE missing_node END
    FROM walk
    JOIN latest_model USING (tree_no, node_no)
    LEFT JOIN candidate_features USING (customer_id, product_id, input)
    WHERE feature <> 'leaf'
), margins AS (
    SELECT customer_id, product_id, sum(leaf_value) AS total
    FROM walk JOIN latest_model USING (tree_no, node_no)
    WHERE feature = 'leaf'
    GROUP BY customer_id, product_id
)
SELECT customer_id, product_id, week, coalesce(total, 0) AS margin, 1 / (1 + exp(-margin)) AS probability,
       (probability > 0.5)::INT AS prediction
FROM build_scoring_dataset LEFT JOIN margins USING (customer_id, product_id)
