"""Structured Streaming jobs over the trade change feed."""
