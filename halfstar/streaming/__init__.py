"""Structured Streaming jobs that update stored tables as ratings arrive."""
