-- The whole lists' measures with their change from week to week.
-- uses: batch_backtest
SELECT batch_date, predictions, bought_pairs, precision, recall, f1, predictions_per_pair,
       precision - lag(precision) OVER weeks AS precision_change,
       recall - lag(recall) OVER weeks AS recall_change,
       f1 - lag(f1) OVER weeks AS f1_change,
       predictions_per_pair - lag(predictions_per_pair) OVER weeks AS predictions_per_pair_change
FROM batch_backtest
WHERE policy = 'all'
WINDOW weeks AS (ORDER BY batch_date)
