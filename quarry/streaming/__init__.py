"""Structured Streaming jobs: a live churn table, request scoring and a monitor."""
