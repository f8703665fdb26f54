-- Customers per precision bin. A customer's bin is the number of lower edges that it reaches, in whole numbers.
-- uses: precision_by_customer
WITH ranges AS (
    SELECT batch_date, min(precision) AS low, max(precision) AS high,
           arg_min({'n': hits, 'd': recommended}, precision) AS a,
           arg_max({'n': hits, 'd': recommended}, precision) AS b
    FROM precision_by_customer
    GROUP BY batch_date
), placed AS (
    SELECT batch_date, customer_id, count(*) AS bin
    FROM precision_by_customer JOIN ranges USING (batch_date), range(20) edges(e)
    WHERE CASE WHEN low = high THEN e <= 10
               ELSE 20 * hits * a.d * b.d >= ((20 - e) * a.n * b.d + e * b.n * a.d) * recommended END
    GROUP BY batch_date, customer_id
), spans AS (
    SELECT batch_date, if(low = high, low - 0.5, low) AS origin, if(low = high, 1, high - low) / 20 AS width FROM ranges
)
SELECT batch_date, bin::INT AS bin, origin + (bin - 1) * width AS lower_edge, origin + bin * width AS upper_edge,
       count(customer_id) AS customers
FROM spans CROSS JOIN range(1, 21) bins(bin) LEFT JOIN placed USING (batch_date, bin)
GROUP BY batch_date, bin, origin, width
