"""Text corpus preparation for LLM training: archiving, cleaning, filtering and mixing.

Nothing else in the library depends on this package.
"""
