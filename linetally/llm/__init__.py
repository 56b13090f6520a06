"""Text corpus preparation for language-model training: scoring, filtering, deduplication, mixing and encoding.

Nothing else in the library depends on this package.
"""
