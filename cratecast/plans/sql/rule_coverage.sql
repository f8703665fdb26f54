-- Every readable condition tested on every prediction.
-- uses: customer_activity
WITH conditions AS (
    SELECT rule_id, split_part(c, ' ', 1) AS feature, split_part(c, ' ', 2) AS sign,
           try_cast(split_part(c, ' ', 3) AS DOUBLE) AS bound
    FROM (SELECT rule_id, unnest(conditions) AS c FROM explanation_rules)
    WHERE regexp_full_match(c, '(x|y|num_deliver_per_week|size|total_transactions) (=|<|<=|>|>=) -?[0-9]+(\.[0-9]+)?')
), described AS MATERIALIZED (
    SELECT row_number() OVER () AS id, (probability > 0.5)::INT AS predicted,
           MAP {'x': x, 'y': y, 'num_deliver_per_week': num_deliver_per_week, 'size': size,
                'total_transactions': coalesce(total_transactions, 0)} AS inputs
    FROM past_predictions
    LEFT JOIN (SELECT DISTINCT * FROM outlets) USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM products) USING (product_id)
    LEFT JOIN customer_activity USING (customer_id)
), covering AS (
    SELECT rule_id, id, predicted FROM explanation_rules, described
    EXCEPT
    SELECT rule_id, id, predicted FROM conditions, described
    WHERE (CASE sign WHEN '=' THEN inputs[feature] = bound WHEN '<' THEN inputs[feature] < bound
                     WHEN '<=' THEN inputs[feature] <= bound WHEN '>' THEN inputs[feature] > bound
                     ELSE inputs[feature] >= bound END) IS NOT TRUE
)
SELECT rule_id,
       (coalesce(max(len(r.conditions)), 0) - (SELECT count(*) FROM conditions c WHERE c.rule_id = r.rule_id))::INT
           AS ignored_conditions,
       count(id) AS covered, count(*) FILTER (predicted = predicted_class) AS agreeing,
       coalesce(agreeing / nullif(covered, 0), 0) AS precision
FROM explanation_rules r LEFT JOIN covering USING (rule_id)
GROUP BY rule_id
