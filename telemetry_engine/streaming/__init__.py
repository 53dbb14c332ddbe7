"""Structured Streaming jobs over activity files as they arrive."""
