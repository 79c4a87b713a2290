"""Business rules for the roster. They expect the conformed columns returned by ``Sources``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorboard.functions.text import normalize_text

# Joins sort in this key order, which keeps each AE's rows adjacent for better shuffle compression.
AE_DATE_KEYS = ["employee_code", "report_date"]


def ae_name() -> Column:
    """Return the AE's full name, or null if the first or last name is null."""
    return F.expr("concat(fst_nm, ' ', lst_nm) AS ae_name")


def is_active() -> Column:
    """Return whether the AE is currently active."""
    return F.expr("active_cd = 'y'")


def in_plus_division() -> Column:
    """Whether the division is any Plus division, Retention Plus included."""
    return F.expr("contains(division, 'plus')")


def is_active_refi_plus() -> Column:
    """Return whether the AE is active in a Refi Plus division, the scope of the report."""
    return is_active() & F.expr("startswith(division, 'refi plus')")


def is_excluded(excluded_codes: Sequence[str]) -> Column:
    """Return whether the employee code is excluded, ignoring case and trailing spaces."""
    return F.col("employee_code").isin(
        [normalize_text(F.lit(code)) for code in excluded_codes]
    )


def is_reported(excluded_codes: Sequence[str]) -> Column:
    """Return whether a Refi Plus AE is on the scorecard. Manager and trainee divisions are not."""
    in_scope = F.expr(
        "NOT contains(division, 'avp') AND NOT contains(division, 'rookie')"
    )
    return in_scope & F.isnotnull("employee_code") & ~is_excluded(excluded_codes)
