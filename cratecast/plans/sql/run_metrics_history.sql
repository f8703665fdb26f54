-- The numbers in each run's metrics file.
WITH documents AS (
    SELECT run_date, CASE WHEN json_valid(content) THEN content END AS document
    FROM run_artifacts
    WHERE path = 'model_export/metrics.json'
), numbers AS (
    SELECT run_date, coalesce(json_type(document) = 'OBJECT', false) AS readable, name,
           CASE WHEN json_type(document, '$.' || name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(json_extract(document, '$.' || name) AS DOUBLE) END AS number
    FROM documents,
         (VALUES ('accuracy'), ('precision'), ('recall'), ('f1_score'), ('roc_auc'), ('threshold')) names(name)
)
SELECT * FROM numbers
PIVOT (max(number) FOR name IN ('accuracy', 'precision', 'recall', 'f1_score', 'roc_auc', 'threshold'))
