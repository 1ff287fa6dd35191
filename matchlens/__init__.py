"""matchlens: Spark jobs for a match-interest classifier and its dashboards.

The package trains a linear classifier that labels two-player game matches as
interesting, scores match events in batch and as streams, keeps the scored
documents in a keyed store that survives restarts, and answers the dashboard
queries (counts, time and numeric histograms, latest values, moving averages,
top terms) over the stored documents.  Everything runs as Spark DataFrame,
MLlib and Structured Streaming plans.
"""

__version__ = "0.1.0"
