"""Structured Streaming jobs over a feed of passenger records."""
