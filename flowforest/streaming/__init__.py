"""Structured Streaming jobs over arriving flow records."""
