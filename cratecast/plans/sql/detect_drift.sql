-- The drift score over all tests, and its verdict.
-- uses: drift_rows, numeric_drift, categorical_drift
SELECT (SELECT count(*) FROM drift_rows WHERE is_baseline) AS baseline_rows,
       (SELECT count(*) FROM drift_rows WHERE is_recent) AS recent_rows,
       count(drift)::INT AS features_analyzed,
       coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (drift), '') AS drifted_features,
       coalesce(sum(points) FILTER (drift), 0)::DOUBLE AS drift_score,
       drift_score >= 2 AS drift_detected
FROM (SELECT feature, drift, 1.0 AS points FROM numeric_drift
      UNION ALL SELECT feature, drift, 0.5 FROM categorical_drift)
