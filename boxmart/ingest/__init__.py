"""Ingest landed JSON responses into the staging tables."""
