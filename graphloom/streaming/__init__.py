"""Structured Streaming jobs over the change feed and raw bill lines."""
