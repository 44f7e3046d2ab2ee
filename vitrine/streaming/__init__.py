"""Structured Streaming forms of the clickstream loads."""
