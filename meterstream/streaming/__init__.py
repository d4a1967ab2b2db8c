"""Structured Streaming jobs: the monitoring job, its state, and the file loader."""
