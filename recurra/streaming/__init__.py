"""Structured Streaming jobs that keep usage tables current."""
