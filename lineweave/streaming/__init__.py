"""Structured Streaming jobs that incrementally update stored tables as hits, rules and exports arrive."""
