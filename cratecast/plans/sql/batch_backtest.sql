-- The quality of each week's whole list and of its first 3,200 pairs.
-- uses: prediction_outcomes, batch_pairs
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY probability DESC, customer_id, product_id) AS place
    FROM prediction_outcomes
), counted AS (
    SELECT batch_date, policy, count(*) AS predictions,
           (SELECT count(*) FROM batch_pairs b WHERE b.batch_date = r.batch_date) AS bought_pairs,
           sum(hit)::BIGINT AS tp
    FROM ranked r JOIN (VALUES ('all'), ('top_3200')) policies(policy) ON policy = 'all' OR place <= 3200
    GROUP BY batch_date, policy
), rated AS (
    SELECT *, predictions - tp AS fp, bought_pairs - tp AS fn, tp / predictions AS precision,
           coalesce(tp / nullif(bought_pairs, 0), 0) AS recall
    FROM counted
)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
       2 * tp / (2 * tp + fp) AS internal_f1,
       coalesce(predictions / nullif(bought_pairs, 0), 0) AS predictions_per_pair
FROM rated
