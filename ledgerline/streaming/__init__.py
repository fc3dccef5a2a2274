"""Structured Streaming jobs over arriving daily transaction files."""
