"""Structured Streaming jobs that keep lineages, transitions and child sets
current as edits arrive."""
