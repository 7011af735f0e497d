"""Structured Streaming jobs that incrementally update tables as new files arrive."""
