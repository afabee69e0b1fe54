"""Data quality: warehouse checks, constraint validation and profiling of staging tables."""
