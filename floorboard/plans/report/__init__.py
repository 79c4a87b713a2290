"""Scorecard pipeline stages, report assembly, storage and backfills."""
