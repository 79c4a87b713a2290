"""Spark jobs that build scorecards and analytics for a mortgage sales floor."""

__version__ = "0.1.0"
