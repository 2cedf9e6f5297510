"""Structured Streaming jobs over arriving experiments rows."""
