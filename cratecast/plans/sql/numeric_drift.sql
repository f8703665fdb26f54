-- Two-sample Kolmogorov-Smirnov tests of the numeric features.
-- uses: drift_rows
WITH observed AS (
    SELECT feature, v, is_baseline, is_recent
    FROM drift_rows UNPIVOT (v FOR feature IN (y, x, num_deliver_per_week, size, items_last_week, items_roll4_mean))
), moments AS (
    SELECT feature, count(*) FILTER (is_baseline) AS n, count(*) FILTER (is_recent) AS m,
           abs(favg(v) FILTER (is_recent) - favg(v) FILTER (is_baseline))
               / (stddev_samp(v) FILTER (is_baseline) + 1e-8) AS mean_diff,
           var_samp(v) FILTER (is_recent) / (var_samp(v) FILTER (is_baseline) + 1e-8) AS variance_ratio
    FROM observed
    GROUP BY feature
), steps AS (
    SELECT feature, sum(is_baseline::INT) OVER upto AS baseline_upto, sum(is_recent::INT) OVER upto AS recent_upto
    FROM observed
    WINDOW upto AS (PARTITION BY feature ORDER BY v)
), distances AS (
    SELECT feature, mean_diff, variance_ratio, max(abs(baseline_upto / n - recent_upto / m)) AS statistic,
           statistic * sqrt(n * m / (n + m)) AS z
    FROM steps JOIN moments USING (feature)
    WHERE n > 30 AND m > 30
    GROUP BY feature, mean_diff, variance_ratio, n, m
), tested AS (
    SELECT *, CASE WHEN z < 0.05 THEN 1
                   ELSE (SELECT 2 * sum(pow(-1, k - 1) * exp(-2 * k * k * z * z)) FROM range(1, 200) terms(k)) END AS p
    FROM distances
)
SELECT feature, coalesce(n, 0) AS n_baseline, coalesce(m, 0) AS n_recent, statistic,
       CASE WHEN p < 1e-9 THEN 0 ELSE p END AS p_value, p < 0.05 AS drift, tested.mean_diff, tested.variance_ratio
FROM (VALUES ('y'), ('x'), ('num_deliver_per_week'), ('size'), ('items_last_week'), ('items_roll4_mean')) names(feature)
LEFT JOIN moments USING (feature)
LEFT JOIN tested USING (feature)
