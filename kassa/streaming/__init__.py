"""Structured Streaming jobs over the raw message stream."""
