"""Structured Streaming jobs over the flat feed as it lands."""
