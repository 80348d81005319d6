"""Structured Streaming jobs that update tables as trace and statistics files arrive."""
