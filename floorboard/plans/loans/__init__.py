"""Loan progress and bottlenecks from application to funding."""
