"""Structured Streaming jobs that incrementally update stored tables as batch files arrive."""
