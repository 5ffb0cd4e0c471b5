"""Structured Streaming jobs over arriving encounter files."""
