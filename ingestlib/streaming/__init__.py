"""Structured Streaming flows that keep destination tables in sync with their sources."""
