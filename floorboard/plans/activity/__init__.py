"""Trends, totals and estimates over the event log."""
