-- The bundle files that runs without drift take over.
-- uses: retrain_decision
SELECT d.run_date, a.path, a.run_date AS copied_from, a.content, d.reason
FROM retrain_decision d JOIN run_artifacts a ON a.run_date = d.previous_model_date
WHERE d.action = 'reuse' AND starts_with(a.path, 'model_export/')
