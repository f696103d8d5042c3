"""Streaming jobs that incrementally update tables as transfers and alerts arrive."""
