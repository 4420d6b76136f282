"""Structured Streaming jobs over arriving demand loads and serving requests."""
