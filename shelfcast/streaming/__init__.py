"""Structured Streaming jobs that score incoming rows and update stored statistics."""
