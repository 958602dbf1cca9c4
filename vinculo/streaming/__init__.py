"""Structured Streaming jobs that keep tables current as files arrive."""
