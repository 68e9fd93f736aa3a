"""Structured Streaming jobs that keep decision and monitoring tables up to date."""
