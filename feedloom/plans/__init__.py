"""Whole jobs (publish a snapshot, dry runs, delta) and the named queries over the
landed tables."""
