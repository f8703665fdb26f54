-- A profile of every raw input column.
-- uses: column_types
WITH cells AS (
    SELECT 'purchases' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'outlets', * FROM (SELECT COLUMNS(*)::VARCHAR FROM outlets)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), distinct_rows(table_name, n) AS (
    SELECT 'purchases', count(*) FROM (SELECT DISTINCT * FROM purchases)
    UNION ALL SELECT 'outlets', count(*) FROM (SELECT DISTINCT * FROM outlets)
    UNION ALL SELECT 'products', count(*) FROM (SELECT DISTINCT * FROM products)
), typed AS (
    SELECT *, CASE WHEN is_numeric THEN try_cast(cell AS DOUBLE) END AS v
    FROM cells JOIN column_types USING (column_name)
), summary AS (
    SELECT table_name, column_name, data_type, is_numeric, count(*) AS n_rows,
           count(*) - max(n) AS duplicate_rows, count(*) - count(cell) AS nulls,
           avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
           median(v) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
    FROM typed JOIN distinct_rows USING (table_name)
    GROUP BY table_name, column_name, data_type, is_numeric
)
SELECT s.* EXCLUDE (is_numeric), CASE WHEN s.is_numeric THEN (
           SELECT count(*) FROM typed t
           WHERE t.table_name = s.table_name AND t.column_name = s.column_name
             AND (v < q25 - 1.5 * (q75 - q25) OR v > q75 + 1.5 * (q75 - q25))
       ) END AS outliers
FROM summary s
