-- A profile of every column of the processed data set.
-- uses: build_processed_dataset, column_types
WITH profiled AS (
    SELECT * EXCLUDE (row_no) FROM build_processed_dataset
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM profiled)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, CASE WHEN is_numeric THEN try_cast(cell AS DOUBLE) END AS v
    FROM cells JOIN column_types USING (column_name)
), summary AS (
    SELECT column_name, data_type, is_numeric, count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profiled)) AS duplicate_rows,
           count(*) - count(cell) AS nulls,
           avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
           median(v) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
    FROM typed
    GROUP BY column_name, data_type, is_numeric
)
SELECT s.* EXCLUDE (is_numeric), CASE WHEN s.is_numeric THEN (
           SELECT count(*) FROM typed t
           WHERE t.column_name = s.column_name AND (v < q25 - 1.5 * (q75 - q25) OR v > q75 + 1.5 * (q75 - q25))
       ) END AS outliers
FROM summary s
