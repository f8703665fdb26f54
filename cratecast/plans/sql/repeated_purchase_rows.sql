-- Purchase rows that occur more than once.
SELECT *, count(*) AS copies FROM purchases GROUP BY ALL HAVING count(*) > 1
