"""Structured Streaming jobs that keep records, team statistics and entry checks current."""
