-- Each set's weeks and class sizes under the offline study's split.
-- uses: panel_weeks
SELECT *, positives / (positives + negatives) AS positive_share,
       positives / (positives + negatives_kept) AS kept_positive_share
FROM (
    SELECT CASE WHEN week <= q70 THEN 'train' WHEN week <= q85 THEN 'val' ELSE 'test' END AS split,
           min(week) AS first_week, max(week) AS last_week,
           sum(positives)::BIGINT AS positives, sum(negatives)::BIGINT AS negatives,
           sum(CASE WHEN week <= q70 THEN least(negatives, 4 * positives) ELSE negatives END)::BIGINT
               AS negatives_kept
    FROM panel_weeks
    GROUP BY 1
)
