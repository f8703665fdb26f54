-- The required files that each run date lacks.
WITH checked AS (
    SELECT d.run_date, n.needed, EXISTS (
               SELECT 1 FROM uploads u
               WHERE u.run_date = d.run_date AND u.file_name = n.needed AND u.content IS NOT NULL
           ) AS present
    FROM (SELECT DISTINCT run_date FROM uploads) d,
         (VALUES ('outlets.parquet'), ('products.parquet'), ('purchases.parquet')) n(needed)
)
SELECT run_date, (count(*) FILTER (present))::INT AS files_present,
       coalesce(string_agg(needed, ',' ORDER BY needed) FILTER (NOT present), '') AS missing_files,
       CASE WHEN bool_and(present) THEN 'process' ELSE 'skip' END AS decision
FROM checked
GROUP BY run_date
