"""Structured Streaming jobs over landing folders of daily export files."""
