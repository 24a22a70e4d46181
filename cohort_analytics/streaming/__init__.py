"""Structured Streaming jobs over arriving enrollment records."""
