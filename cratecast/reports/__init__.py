"""Reporting tables: data profiles, recommendation lists and backtests."""
