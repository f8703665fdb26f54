-- The weekly panel's rows of each class per week, beside the quantiles of week that cut it.
-- uses: weekly_panel
SELECT week, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (SELECT quantile_cont(week, 0.70::DOUBLE) FROM weekly_panel) AS q70,
       (SELECT quantile_cont(week, 0.80::DOUBLE) FROM weekly_panel) AS q80,
       (SELECT quantile_cont(week, 0.85::DOUBLE) FROM weekly_panel) AS q85,
       (SELECT quantile_cont(week, 0.90::DOUBLE) FROM weekly_panel) AS q90
FROM weekly_panel
GROUP BY week
