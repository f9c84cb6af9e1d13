"""Structured Streaming jobs that keep views and the trip table current."""
