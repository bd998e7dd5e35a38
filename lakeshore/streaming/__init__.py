"""Structured Streaming jobs: score event windows and landed-file ingestion."""
