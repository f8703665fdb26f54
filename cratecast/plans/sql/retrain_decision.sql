-- Whether each run trains or reuses a model.
WITH facts AS (
    SELECT run_date,
           (SELECT max(a.run_date) FROM run_artifacts a
            WHERE path = 'model_export/model.bin'
              AND r.run_date - a.run_date BETWEEN 7 AND 364 AND (r.run_date - a.run_date) % 7 = 0
           ) AS previous_model_date,
           (SELECT regexp_full_match(content, '(?i)[ \t\r\n]*true[ \t\r\n]*') FROM run_artifacts a
            WHERE a.run_date = r.run_date AND path = 'drift_detection/drift_detected.txt'
           ) AS drift_flag
    FROM (SELECT DISTINCT run_date FROM run_artifacts) r
)
SELECT *,
       CASE WHEN previous_model_date IS NULL THEN 'no_previous_model'
            WHEN drift_flag IS NULL THEN 'drift_unknown'
            WHEN drift_flag THEN 'drift_detected'
            ELSE 'no_drift_detected' END AS reason,
       CASE WHEN reason = 'no_drift_detected' THEN 'reuse' ELSE 'train' END AS action
FROM facts
