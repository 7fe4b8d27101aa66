"""Structured Streaming jobs over arriving item deliveries."""
