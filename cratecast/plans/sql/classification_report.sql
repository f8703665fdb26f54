-- Per-class measures of each week's scores, with their plain and weighted means.
-- uses: prediction_outcomes
WITH counted AS (
    SELECT batch_date, class, count(*) FILTER (hit = class) AS support,
           count(*) FILTER (predicted = class) AS given,
           count(*) FILTER (hit = class AND predicted = class) AS correct, avg((hit = predicted)::INT) AS accuracy
    FROM prediction_outcomes, (VALUES (0), (1)) classes(class)
    GROUP BY batch_date, class
), per_class AS (
    SELECT batch_date, class::VARCHAR AS entry, coalesce(correct / nullif(given, 0), 0) AS precision,
           coalesce(correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support, accuracy
    FROM counted
)
SELECT * FROM per_class
UNION ALL
SELECT batch_date, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM per_class GROUP BY batch_date
UNION ALL
SELECT batch_date, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM per_class GROUP BY batch_date
