"""Structured Streaming jobs: continuous ingest, running totals, deduplication and keyed merges."""
