"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and output and
checkpoint folders and returns the started queries; one checkpoint per
query.  File sinks commit each micro-batch exactly once; running counts
are written per batch id, so a batch replayed after a restart overwrites
its own output instead of adding to it.
"""
