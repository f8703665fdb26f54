-- Purchase days under the three week keys.
SELECT purchase_day, week, year_week, (dense_rank() OVER (ORDER BY year_week))::INT AS week_index, n_rows
FROM (
    SELECT purchase_date::DATE AS purchase_day,
           (CASE WHEN purchase_date > TIMESTAMP '2024-12-29' THEN 53 ELSE weekofyear(purchase_date) END)::INT AS week,
           (isoyear(purchase_date) * 100 + weekofyear(purchase_date))::INT AS year_week,
           count(*) AS n_rows
    FROM purchases
    WHERE purchase_date IS NOT NULL
    GROUP BY ALL
)
