"""Scans and sinks: raw record tables, captured API pages, snapshots, CSV."""
