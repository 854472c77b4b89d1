"""Structured Streaming jobs that keep the batch tables current as events arrive."""
