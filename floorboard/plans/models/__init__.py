"""Forecasts, risk scores and other fitted models."""
