"""Training, tuning, exporting, scoring and explaining the purchase classifier."""
