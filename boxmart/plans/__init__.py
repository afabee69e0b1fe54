"""Scheduled jobs that orchestrate ingestion, warehouse updates and data quality checks."""
