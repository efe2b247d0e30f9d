"""Structured Streaming jobs over the change feeds and the landing area."""
