"""Structured Streaming jobs over the warehouse refresh log."""
