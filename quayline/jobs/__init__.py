"""Batch jobs: operators combined with the writes, logs and commits that make them retryable."""
