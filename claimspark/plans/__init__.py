"""Read-only analyses: each function transforms input DataFrames into one report DataFrame."""
