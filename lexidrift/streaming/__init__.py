"""Structured Streaming jobs over arriving posts and feed lines."""
