"""Structured Streaming versions of the request, event, feature and score jobs."""
