"""Structured Streaming jobs: bronze ingest, quality gate and monitors."""
