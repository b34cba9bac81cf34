"""Structured Streaming jobs over the file-change feed and transfer outcomes."""
