"""Schemas, readers and writers for the inputs, the stored history and the run folders."""
