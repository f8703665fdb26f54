-- Every candidate walked down every tree with two of its inputs replaced.
-- uses: build_scoring_dataset, candidate_features, latest_model
WITH RECURSIVE walk(set_items, set_days, customer_id, product_id, tree_no, node_no) AS (
    SELECT set_items, set_days, customer_id, product_id, tree_no, node_no
    FROM unnest([0, 1, 2, 5, 10]) i(set_items), unnest([0, 1, 7, 30]) d(set_days), build_scoring_dataset, latest_model
    WHERE node_no = 0
    UNION ALL
    SELECT set_items, set_days, customer_id, product_id, tree_no,
           CASE (CASE WHEN feature = 'items_last_week' THEN set_items
                      WHEN feature = 'avg_time_between_sales' THEN set_days
                      WHEN wanted IS NULL THEN number
                      ELSE (word = wanted)::INT END) < split_value
                WHEN true THEN yes_node WHEN false THEN no_node ELSE missing_node END
    FROM walk
    JOIN latest_model USING (tree_no, node_no)
    LEFT JOIN candidate_features USING (customer_id, product_id, input)
    WHERE feature <> 'leaf'
), margins AS (
    SELECT set_items, set_days, sum(leaf_value) AS margin
    FROM walk JOIN latest_model USING (tree_no, node_no)
    WHERE feature = 'leaf'
    GROUP BY set_items, set_days, customer_id, product_id
)
SELECT set_items AS items_last_week, set_days AS avg_time_between_sales, count(*) AS candidates,
       avg(1 / (1 + exp(-margin))) AS mean_probability
FROM margins
GROUP BY set_items, set_days
