"""Structured Streaming jobs that keep clean calls and subscriber features current."""
