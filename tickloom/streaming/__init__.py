"""Structured Streaming jobs that incrementally update stored tables as vendor files arrive."""
