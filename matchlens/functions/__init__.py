"""Column expressions: casts, JSON event parsing, time and scoring."""
