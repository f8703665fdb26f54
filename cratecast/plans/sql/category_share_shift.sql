-- Each category's and brand's rows and share on both sides of the drift test.
-- uses: drift_rows
SELECT *,
       coalesce(baseline_rows / nullif(sum(baseline_rows) OVER (PARTITION BY feature), 0), 0) AS baseline_share,
       coalesce(recent_rows / nullif(sum(recent_rows) OVER (PARTITION BY feature), 0), 0) AS recent_share,
       baseline_rows > 0 AND recent_rows > 0 AS is_common
FROM (
    SELECT feature, value, count(*) FILTER (is_baseline) AS baseline_rows, count(*) FILTER (is_recent) AS recent_rows
    FROM drift_rows UNPIVOT (value FOR feature IN (category, brand))
    WHERE is_baseline OR is_recent
    GROUP BY feature, value
)
