-- Lines per day, per week ending on Monday, and per month.
-- uses: clean_purchases
WITH days AS (
    SELECT unnest(generate_series(min(purchase_date)::DATE, max(purchase_date)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM clean_purchases
), daily AS (
    SELECT d, count(order_id) AS n FROM days LEFT JOIN clean_purchases ON purchase_date::DATE = d GROUP BY d
)
SELECT 'day' AS grain, d AS period_end, n AS n_lines FROM daily WHERE n > 0
UNION ALL SELECT 'week', d + ((8 - isodow(d)) % 7)::INT, sum(n)::BIGINT FROM daily GROUP BY 2
UNION ALL SELECT 'month', last_day(d), sum(n)::BIGINT FROM daily GROUP BY 2
