"""Structured Streaming jobs over arriving staging rows."""
