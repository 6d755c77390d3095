"""Structured Streaming jobs over memory readings, console lines and arc changes."""
