"""Restartable incremental loading with Structured Streaming."""
