-- Each week's set and class sizes.
-- uses: panel_weeks
SELECT week, CASE WHEN week <= q80 THEN 'train' WHEN week <= q90 THEN 'val' ELSE 'test' END AS split,
       positives, negatives,
       CASE WHEN week <= q80 THEN least(negatives, 2 * positives) ELSE negatives END AS negatives_kept,
       q80 AS train_cut, q90 AS val_cut
FROM panel_weeks
