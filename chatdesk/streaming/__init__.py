"""Structured Streaming versions of the mart's jobs."""
