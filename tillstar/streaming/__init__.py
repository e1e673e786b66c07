"""Streaming jobs over file sources, with exactly-once processing across restarts."""
