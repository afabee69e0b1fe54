"""Text preprocessing for language model training: cleaning, deduplication, scoring, mixing and formatting.

The operators take DataFrames; ``queries`` applies each to a folder of tables. Nothing else in the library depends
on this package.
"""
