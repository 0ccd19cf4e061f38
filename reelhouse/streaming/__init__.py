"""Structured Streaming jobs over the inbox folders."""
