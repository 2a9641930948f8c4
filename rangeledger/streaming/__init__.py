"""Structured Streaming jobs that incrementally update stored tables as calls and changes arrive."""
