"""Structured Streaming jobs that keep results current as export files arrive."""
