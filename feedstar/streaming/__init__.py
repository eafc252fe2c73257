"""Structured Streaming versions of the load and staging jobs."""
