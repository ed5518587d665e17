"""Readers and writers: the input tables, CSV files and versioned snapshots."""
