"""Structured Streaming jobs that keep tables up to date. All jobs can be stopped and restarted."""
