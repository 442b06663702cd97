"""Structured Streaming versions of the search-log and leg-staging jobs."""
