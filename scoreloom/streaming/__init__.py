"""Structured Streaming queries that update tables incrementally as records arrive."""
