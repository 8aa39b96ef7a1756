"""Table I/O: scans, the table store, scratch storage, CSV parsing and synthetic data."""
