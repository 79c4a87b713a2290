"""Skew-tolerant DataFrame operators that stay distributed when one key holds most of the rows."""
