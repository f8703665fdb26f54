-- The processed rows, marked as belonging to the baseline, to the last two weeks, or both.
-- uses: build_processed_dataset, training_weeks
SELECT *, week IN (SELECT week FROM training_weeks) AS is_baseline, week >= max(week) OVER () - 1 AS is_recent
FROM build_processed_dataset
