"""The loan table, maintained from a change data capture (CDC) feed that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import start_of_month
from floorboard.functions.loans import change_sequence, loan_key
from floorboard.functions.text import normalize_text
from floorboard.operators.joins import anti_join, get_newer_changes, union_by_name
from floorboard.sources.arrivals import apply_new_rows, split_into_batches
from floorboard.sources.schemas import SCHEMAS, get_schema_ddl
from floorboard.sources.scratch import cached, new_work_dir
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources

_LOAN_KEYS = ["loan_key"]


def _get_applicable_updates(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each loan's latest update, unless ``loans`` already reflects it or a newer one."""

    def with_loan_key(df: DataFrame) -> DataFrame:
        return df.dropna(subset=["loan_num", "update_id"]).withColumn(
            "loan_key", loan_key()
        )

    applied = union_by_name(loans, updates.limit(0))
    return get_newer_changes(
        with_loan_key(updates), with_loan_key(applied), _LOAN_KEYS, change_sequence()
    )


def merge_loan_updates(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply raw updates to raw loans, ignoring updates without a loan number."""
    latest_updates = _get_applicable_updates(loans, updates)
    unchanged_loans = anti_join(
        loans.withColumn("loan_key", loan_key()), latest_updates, _LOAN_KEYS
    )
    is_deleted = normalize_text("change_kind").eqNullSafe(F.lit("delete"))
    return (
        union_by_name(unchanged_loans, latest_updates)
        .filter(~is_deleted)
        .select(*SCHEMAS["loans"])
    )


class LoanTable:
    """A merge-on-read copy of the loans that preserves the raw source values.

    A merge only appends to a change table that is applied at read time, so its cost scales with
    the batch. ``fold_in`` compacts the changes into the base table, which is partitioned by
    application month. Each row records the change that produced it, and deleted loans remain as
    tombstones, so late-arriving changes can be distinguished from new ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        update_ddl = get_schema_ddl("loan_updates")
        self.rows = StoredTable(
            spark,
            f"{path}/loans",
            f"{update_ddl}, vintage date, loan_key string",
            "vintage",
        )
        self.changes = StoredTable(spark, f"{path}/changes", update_ddl)
        self.quarantine = StoredTable(spark, f"{path}/quarantine", update_ddl)

    def start_from(self, loans: DataFrame) -> None:
        """Load an initial extract of the loans, unless the table is already initialized."""
        if not self.rows.version():
            derived_columns = {
                "vintage": start_of_month("application_dtm"),
                "loan_key": loan_key(),
            }
            self.rows.replace(
                union_by_name(self.rows.read(), loans.withColumns(derived_columns))
            )

    def merge(self, updates: DataFrame) -> None:
        """Append each loan's latest change and quarantine changes without a loan number."""
        invalid_updates = updates.filter("loan_num IS NULL").distinct()
        self.quarantine.append(
            anti_join(invalid_updates, self.quarantine.read(), ["update_id"])
        )
        self.changes.append(_get_applicable_updates(self.rows.read([]), updates))

    def fold_in(self) -> None:
        """Compact pending changes into the affected monthly partitions to speed up reads.

        Reads return the same loans before, after, and if this is interrupted between its two steps.
        """
        with cached(
            _get_applicable_updates(self.rows.read(), self.changes.read())
        ) as latest_updates:
            self.rows.upsert(
                latest_updates.withColumn("vintage", start_of_month("application_dtm")),
                _LOAN_KEYS,
            )
        self.changes.replace(self.changes.read([]))

    def loans(self) -> DataFrame:
        """Return the current loans with the source schema."""
        return merge_loan_updates(self.rows.read(), self.changes.read())


def run_loan_merge(
    spark: SparkSession,
    data_dir: str,
    batches: int = 2,
    work_dir: str | None = None,
    new_only: bool = False,
    fold_in: bool = False,
) -> DataFrame:
    """Merge the feed of inserts, updates and deletes into a stored copy of the loans and return it.

    With ``new_only``, the updates since the last such run form one batch. Otherwise, the whole feed
    is split into ``batches``. Set ``fold_in`` periodically to compact accumulated changes.
    """
    sources = Sources(spark, data_dir)
    table = LoanTable(spark, work_dir or new_work_dir(spark, "loan-merge"))
    table.start_from(sources.raw("loans"))
    if new_only:
        apply_new_rows(
            sources.raw("loan_updates"), "loan_updates", table.changes, table.merge
        )
    else:
        for batch in split_into_batches(
            sources.raw("loan_updates"), "loan_updates", batches
        ):
            table.merge(batch)
    if fold_in:
        table.fold_in()
    return table.loans()
