"""Scalar business rules implemented as native Spark column expressions.

Every column operation is a call into the JVM, so functions that build large expressions are cached. This is
safe because a Column is immutable and not bound to a session.
"""
