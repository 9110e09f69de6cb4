"""Structured Streaming jobs over export batches."""
