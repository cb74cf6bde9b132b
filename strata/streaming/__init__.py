"""Structured Streaming jobs over delivery files as they arrive."""
