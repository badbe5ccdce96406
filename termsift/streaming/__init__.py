"""Structured Streaming jobs over the landing feed of JSON lines."""
