-- Headline figures of each week's positive predictions.
SELECT batch_date, count(*) AS scored, count(*) FILTER (chosen) AS recommendations,
       count(DISTINCT customer_id) FILTER (chosen) AS customers,
       count(DISTINCT product_id) FILTER (chosen) AS products,
       max(week) FILTER (chosen) AS target_week, avg(probability) FILTER (chosen) AS mean_probability,
       min(probability) FILTER (chosen) AS min_probability, max(probability) FILTER (chosen) AS max_probability
FROM (SELECT *, probability > 0.5 AS chosen FROM past_predictions)
GROUP BY batch_date
