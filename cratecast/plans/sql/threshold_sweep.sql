-- F1 at each threshold, by testing every row against every threshold.
-- uses: prediction_outcomes
WITH counted AS (
    SELECT pct::INT AS threshold_pct, count(*) FILTER (hit = 1 AND probability > pct / 100) AS tp,
           count(*) FILTER (hit = 0 AND probability > pct / 100) AS fp,
           count(*) FILTER (hit = 1 AND probability <= pct / 100) AS fn
    FROM range(10, 91) grid(pct) LEFT JOIN prediction_outcomes ON true
    GROUP BY pct
), rated AS (
    SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM counted
)
SELECT *, f1 > 0 AND row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1 AS is_best FROM rated
