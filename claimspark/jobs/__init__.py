"""Batch jobs that write tables. Each is safe to rerun; a failed run leaves its output unchanged."""
