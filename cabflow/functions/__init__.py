"""Column expressions: time buckets, durations, text rendering, fingerprints and codes."""
