"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, because box score corrections and a game's second team row can arrive arbitrarily late.
The tables converge to the same result regardless of arrival order and micro-batch boundaries.
"""
