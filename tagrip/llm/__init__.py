"""LLM training data preparation: archiving, filtering, deduplication, mixing and encoding.

The rest of the library does not depend on this package.
"""
