-- Each date's list at the highest threshold with which the list before it held half of the bought pairs.
-- uses: prediction_outcomes, batch_pairs
WITH swept AS (
    SELECT batch_date, t::INT AS threshold_pct,
           count(*) FILTER (probability > t / 100) AS predictions,
           (SELECT count(*) FROM batch_pairs b WHERE b.batch_date = p.batch_date) AS bought_pairs,
           count(*) FILTER (probability > t / 100 AND hit = 1) AS tp
    FROM prediction_outcomes p, range(91) AS thresholds(t)
    GROUP BY batch_date, t
), judged AS (
    SELECT *, coalesce(tp / nullif(predictions, 0), 0) AS precision, coalesce(tp / nullif(bought_pairs, 0), 0) AS recall,
           bought_pairs > 0 AND 2 * tp >= bought_pairs AS floor_met
    FROM swept
), hindsight AS (
    SELECT batch_date, coalesce(max(threshold_pct) FILTER (floor_met AND threshold_pct >= 10), 0) AS best
    FROM judged
    GROUP BY batch_date
)
SELECT judged.*
FROM judged
JOIN (SELECT batch_date, lag(best, 1, 50) OVER (ORDER BY batch_date) AS threshold_pct FROM hindsight)
USING (batch_date, threshold_pct)
