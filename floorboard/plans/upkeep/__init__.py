"""Stored tables that are updated incrementally in batches.

Every update is idempotent: applying a batch twice, or retrying it after an interruption, produces
the same table as applying it once.
"""
