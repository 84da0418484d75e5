"""Structured Streaming jobs that incrementally update study tables as events arrive."""
