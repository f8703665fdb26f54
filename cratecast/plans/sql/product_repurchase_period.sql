-- Products ranked by the whole days in their mean gap.
-- uses: purchase_gaps
SELECT *, row_number() OVER (ORDER BY avg_time_between_sales DESC NULLS LAST, product_id) AS position
FROM (
    SELECT product_id, count(*) AS n_lines, floor(avg(gap_seconds) / 86400)::BIGINT AS avg_time_between_sales
    FROM purchase_gaps
    GROUP BY product_id
)
