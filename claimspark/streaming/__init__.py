"""Structured Streaming jobs over the claim feed, with exactly-once semantics across restarts."""
