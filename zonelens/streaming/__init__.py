"""Structured Streaming jobs and the restartable incremental zone assignment."""
