"""Data quality checks that diagnose overstated, understated or missing report metrics."""
