"""Structured Streaming jobs over arriving bronze versions."""
