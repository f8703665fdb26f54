"""The restartable weekly job and the backfill of pending batches."""
