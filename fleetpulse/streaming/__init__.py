"""Structured Streaming jobs over the topics."""
