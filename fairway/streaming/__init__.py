"""Structured Streaming jobs over the results table and the correction feed."""
