"""Structured Streaming jobs over question and tag rows arriving as files."""
