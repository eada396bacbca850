"""Structured Streaming jobs over the append-only landing log."""
