"""Structured Streaming jobs that incrementally update tables as archives, reports and log lines arrive."""
