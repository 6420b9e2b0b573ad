"""Structured Streaming jobs that process the feed of list lines submitted by editors."""
