"""Column expressions: week keys, safe arithmetic, deterministic sampling and tail probabilities."""
