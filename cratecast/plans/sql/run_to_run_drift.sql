-- Each run's last two weeks against the cells before its batch. 1.3580986... is Kolmogorov's 5 percent point.
-- uses: cells_by_delivery
WITH runs AS (
    SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS run
    FROM (SELECT DISTINCT batch_date FROM purchase_batches)
), sides AS (
    SELECT delivery + 1 AS run, 1 AS baseline, 0 AS recent, items_last_week, items_roll4_mean
    FROM cells_by_delivery
    UNION ALL
    SELECT delivery, 0, 1, items_last_week, items_roll4_mean
    FROM cells_by_delivery
    QUALIFY week >= max(week) OVER (PARTITION BY delivery) - 1
), steps AS (
    SELECT run, feature, sum(baseline) OVER whole AS n, sum(recent) OVER whole AS m,
           sum(baseline) OVER (whole ORDER BY v) AS baseline_upto, sum(recent) OVER (whole ORDER BY v) AS recent_upto
    FROM sides UNPIVOT (v FOR feature IN (items_last_week, items_roll4_mean))
    WINDOW whole AS (PARTITION BY run, feature)
), distances AS (
    SELECT run, feature, n, m, max(abs(baseline_upto / n - recent_upto / m)) FILTER (n > 30 AND m > 30) AS statistic
    FROM steps
    GROUP BY run, feature, n, m
)
SELECT batch_date, feature, coalesce(n, 0)::BIGINT AS n_baseline, coalesce(m, 0)::BIGINT AS n_recent, statistic,
       statistic * sqrt(n * m / (n + m)) > 1.3580986393225505 AS drift
FROM runs
CROSS JOIN (VALUES ('items_last_week'), ('items_roll4_mean')) names(feature)
LEFT JOIN distances USING (run, feature)
