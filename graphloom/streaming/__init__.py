"""Structured Streaming jobs that keep running results as input lines arrive."""
