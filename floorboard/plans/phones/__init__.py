"""Analyses of call counters, talk time and phone states."""
