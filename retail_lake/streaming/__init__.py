"""Structured Streaming jobs over sales extracts as they land."""
