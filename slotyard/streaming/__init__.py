"""Structured Streaming jobs over the station record stream."""
