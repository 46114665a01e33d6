"""Structured Streaming jobs over polled snapshots and webhook requests."""
