-- The quality of giving each customer its best k products.
-- uses: prediction_outcomes, batch_pairs
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_date, customer_id ORDER BY probability DESC, product_id) AS place
    FROM prediction_outcomes
), counted AS (
    SELECT batch_date, k::INT AS k, count(*) AS predictions,
           (SELECT count(*) FROM batch_pairs b WHERE b.batch_date = r.batch_date) AS bought_pairs,
           sum(hit)::BIGINT AS tp
    FROM ranked r JOIN range(1, 11) limits(k) ON place <= k
    GROUP BY batch_date, k
), rated AS (
    SELECT *, tp / predictions AS precision, coalesce(tp / nullif(bought_pairs, 0), 0) AS recall FROM counted
)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM rated
