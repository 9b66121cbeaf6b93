"""Structured Streaming jobs that keep derived tables fresh as rows arrive."""
