"""Structured Streaming jobs over landing folders of basket and query lines."""
