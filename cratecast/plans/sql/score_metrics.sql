-- Confusion counts, and the ROC AUC from the hits' mid-ranks.
-- uses: prediction_outcomes
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY batch_date ORDER BY probability)
                  + (count(*) OVER (PARTITION BY batch_date, probability) - 1) / 2 AS mid_rank
    FROM prediction_outcomes
)
SELECT batch_date, count(*) FILTER (hit = 1 AND predicted = 1) AS tp, count(*) FILTER (hit = 0 AND predicted = 1) AS fp,
       count(*) FILTER (hit = 1 AND predicted = 0) AS fn, count(*) FILTER (hit = 0 AND predicted = 0) AS tn,
       (sum(mid_rank * hit) - sum(hit) * (sum(hit) + 1) / 2) / nullif(sum(hit) * sum(1 - hit), 0) AS roc_auc
FROM ranked
GROUP BY batch_date
