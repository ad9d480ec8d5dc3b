"""Structured Streaming versions of the reply jobs."""
