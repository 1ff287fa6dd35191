"""Reusable DataFrame operators: dedup, buckets, histograms, top terms."""
