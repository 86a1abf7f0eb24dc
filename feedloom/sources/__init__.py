"""Readers and writers: landed snapshots, bulk and paged exports, change-detection
state, and the feed files themselves."""
