-- The weeks from which features are fitted.
-- uses: panel_weeks
SELECT week FROM panel_weeks WHERE week <= q80
