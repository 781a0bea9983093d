"""Structured Streaming jobs: ingest, running counts and scoring."""
