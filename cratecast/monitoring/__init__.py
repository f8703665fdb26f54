"""Drift detection and the run registry, which together determine when to retrain."""
