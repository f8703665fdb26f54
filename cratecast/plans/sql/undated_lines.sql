-- Distinct complete sales of the layout that has only a week.
SELECT DISTINCT * FROM undated_purchases WHERE COLUMNS(*) IS NOT NULL AND items > 0
