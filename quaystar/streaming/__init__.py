"""Structured Streaming versions of the load and monitoring jobs."""
