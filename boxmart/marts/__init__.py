"""Reports built on the star schema.

Each report covers all teams or players. Filter by id to select one; on a persisted warehouse, the predicate is
pushed down to the scan.
"""
