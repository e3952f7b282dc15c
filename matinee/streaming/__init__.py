"""Structured Streaming jobs that update logs, models and recommendations as ratings arrive."""
