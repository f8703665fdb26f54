"""Feature engineering: training statistics, calendar features, encoding and scoring candidates."""
