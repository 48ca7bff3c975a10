"""Structured Streaming jobs that keep route reports current as rows arrive."""
