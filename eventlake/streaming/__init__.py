"""Structured Streaming jobs: 15-minute ingest, incremental summary and live metrics."""
