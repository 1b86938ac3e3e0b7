"""Structured Streaming jobs over arriving deliveries."""
