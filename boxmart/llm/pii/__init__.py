"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

``candidates`` extracts candidate spans and their features, ``model`` trains a classifier on them, ``examples``
generates synthetic training data when no labelled data exists, and ``redaction`` applies the pipeline to documents.
"""
