"""Transformations that build the star schema from staging, and the jobs that write its tables."""
