"""Structured Streaming jobs over the delivery event log."""
