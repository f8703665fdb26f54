-- Each customer's recommended, hit and bought products per week.
-- uses: prediction_outcomes, batch_pairs
SELECT batch_date, customer_id, count(*) AS recommended, sum(hit)::BIGINT AS hits,
       (SELECT count(*) FROM batch_pairs b WHERE b.batch_date = p.batch_date AND b.customer_id = p.customer_id)
           AS bought,
       sum(hit) / count(*) AS precision
FROM prediction_outcomes p
GROUP BY batch_date, customer_id
