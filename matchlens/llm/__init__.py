"""Operators for large text corpora: tokenizing, scoring, deduplication, packing and sharding."""
