"""Structured Streaming jobs that update tables as files, messages and amendments arrive."""
