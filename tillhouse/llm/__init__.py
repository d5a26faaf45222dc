"""Text corpus preparation for language model training: filtering, deduplication, mixing and token export.

Nothing else in the library depends on this package. Its runnable jobs are in ``queries``.
"""
