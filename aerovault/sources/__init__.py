"""Readers for source snapshots, the change log and CSV extracts."""
