-- Chi-square tests of the category and brand mix. A tail is one minus a sum of Poisson-like terms.
-- uses: category_share_shift
WITH common AS (
    SELECT *, baseline_rows * sum(recent_rows) OVER one / sum(baseline_rows) OVER one AS expected
    FROM category_share_shift
    WHERE is_common
    WINDOW one AS (PARTITION BY feature)
), misfits AS (
    SELECT feature, (count(*) - 1) / 2 AS a,
           sum(pow(recent_share - baseline_share, 2) / baseline_share) AS statistic,
           sum(pow(recent_rows - expected, 2) / expected) AS count_statistic
    FROM common
    GROUP BY feature
    HAVING count(*) > 1
), tails AS (
    SELECT feature, kind,
           CASE WHEN s = 0 THEN 1
                ELSE 1 - fsum(exp((a + k) * ln(nullif(s, 0) / 2) - s / 2 - lgamma(a + k + 1))) END AS p
    FROM (
        SELECT *, unnest(range((s + 200)::BIGINT)) AS k
        FROM misfits UNPIVOT (s FOR kind IN (statistic, count_statistic))
    )
    GROUP BY feature, kind, s
)
SELECT feature, (SELECT count(*) FROM common c WHERE c.feature = names.feature) AS common_values, statistic,
       CASE WHEN on_shares.p < 1e-9 THEN 0 ELSE on_shares.p END AS p_value, on_shares.p < 0.05 AS drift,
       count_statistic, CASE WHEN on_counts.p < 1e-9 THEN 0 ELSE on_counts.p END AS count_p_value
FROM (VALUES ('category'), ('brand')) names(feature)
LEFT JOIN misfits USING (feature)
LEFT JOIN (SELECT feature, p FROM tails WHERE kind = 'statistic') on_shares USING (feature)
LEFT JOIN (SELECT feature, p FROM tails WHERE kind = 'count_statistic') on_counts USING (feature)
