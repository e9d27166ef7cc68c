"""Readers, writers and ingestion of the landed sources."""
