"""Structured Streaming jobs: continuous ingestion of landed files and running monthly counts."""
