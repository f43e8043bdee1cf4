"""Structured Streaming jobs: windowed counts, running totals, keyed sinks, restarts."""
