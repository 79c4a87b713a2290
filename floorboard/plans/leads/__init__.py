"""Lead lifecycle jobs: handling, transfers and conversion to loans."""
