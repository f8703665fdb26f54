-- One example per bought pair and week, with features from earlier weeks.
-- uses: cells_by_delivery
SELECT * EXCLUDE (delivery) FROM cells_by_delivery WHERE delivery = 0
