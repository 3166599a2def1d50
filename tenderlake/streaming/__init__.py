"""Structured Streaming jobs that incrementally update tables as rows and files arrive."""
