"""Structured Streaming jobs: scoring, publishing, deduplication and live counts."""
