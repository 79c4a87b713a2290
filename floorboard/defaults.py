"""Default dates and codes. Each can be overridden through job arguments."""

from datetime import date

# Date of the current extract.
REPORT_DATE = date(2024, 1, 25)

# Earliest dates covered by the loan table and the event log. Both are Mondays.
LOAN_TABLE_START = date(2023, 7, 3)
EVENT_LOG_START = date(2023, 10, 2)

# Employee codes excluded from the scorecard.
EXCLUDED_CODES = ("a27x",)
