-- Each saved model's split measures per feature, and the change in its share of the gain.
WITH measured AS (
    SELECT model_date, feature, count(*) AS weight, favg(cover) AS mean_cover, favg(gain) AS mean_gain
    FROM model_nodes
    WHERE feature <> 'leaf'
    GROUP BY model_date, feature
), shares AS (
    SELECT *, coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model_date), 0), 0) AS gain_share,
           (row_number() OVER (PARTITION BY model_date ORDER BY mean_gain DESC, feature))::INT AS gain_position,
           (SELECT max(model_date) FROM model_nodes n WHERE n.model_date < m.model_date) AS earlier_date
    FROM measured m
)
SELECT s.* EXCLUDE (earlier_date),
       CASE WHEN s.earlier_date IS NOT NULL THEN s.gain_share - coalesce(e.gain_share, 0) END AS share_change
FROM shares s LEFT JOIN shares e ON e.model_date = s.earlier_date AND e.feature = s.feature
