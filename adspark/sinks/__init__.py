"""Sinks: report exports as CSV or JSON Lines files."""
