"""Structured Streaming jobs: clean event ingest, hourly counts and daily
ticket revenue."""
