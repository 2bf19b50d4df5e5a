"""Structured Streaming jobs: order totals, windows, sinks, offsets, word counts.

Every job takes a streaming DataFrame (from ``streaming.sources``), a
checkpoint folder and an output location, runs with the trigger it is
given (``availableNow`` by default, so a finite backlog is drained and the
query stops), and returns a batch DataFrame over what the sink holds.
"""
