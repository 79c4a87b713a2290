"""Business rules for loans. They expect the conformed columns returned by ``Sources``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorboard.functions.text import normalize_text

# Program name substrings that identify cash-out and rate-and-term refinances.
REFI_MARKERS = ("yr co", "yr rt")

# Loan stages in their usual order, followed by the terminal outcomes.
STAGE_COLUMNS = (
    "application_dtm",
    "pre_in_process_dtm",
    "in_process_date",
    "appr_ord_date",
    "approved_date",
    "funded_date",
)
LOSS_COLUMNS = ("denied_date", "withdrawn_dt", "rescinded_dtm")
END_DATE_COLUMNS = ("funded_date", *LOSS_COLUMNS)


def is_refi() -> Column:
    """Return whether the loan program is a refinance, or null if the program is null."""
    return F.expr(
        " OR ".join(f"contains(uw_program_nm, '{marker}')" for marker in REFI_MARKERS)
    )


def program_class() -> Column:
    """Classify the loan program as ``refi`` or ``other``, or null if the program is null."""
    refi = is_refi()
    return F.when(refi, "refi").when(~refi, "other")


def earliest_end_date() -> Column:
    """Return the date of the loan's earliest terminal outcome, or null if it has none."""
    return F.least(*END_DATE_COLUMNS)


def is_open_refi() -> Column:
    """Return whether the loan is an in-process refinance with no end date."""
    not_ended = " AND ".join(f"{column} IS NULL" for column in END_DATE_COLUMNS)
    return F.expr(f"in_process_date IS NOT NULL AND {not_ended}") & is_refi()


def customer_exit_date() -> Column:
    """Return the rescission date, falling back to the withdrawal date."""
    return F.coalesce("rescinded_dtm", "withdrawn_dt")


def is_opt_out() -> Column:
    """Return whether the customer rescinded or withdrew after the loan was approved."""
    return customer_exit_date() > F.col("approved_date")


def loan_key() -> Column:
    """Return the normalized loan number, the key for joining changes to raw or conformed loans.

    Null loan numbers get salted keys that cannot match any normalized value. This avoids the skew
    of a join sending all null keys to one task.
    """
    salted_key = F.expr(
        "concat('NONE ', xxhash64(application_dtm, lead_id, loan_amount))"
    )
    return F.coalesce(normalize_text("loan_num"), salted_key)


def change_sequence() -> Column:
    """Return the sort key for picking a loan's latest change: change time, then arrival order."""
    return F.struct("changed_at", "update_id")
