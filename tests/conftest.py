import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from floorboard.operators import groups
from floorboard.session import build_session
from floorboard.sources.files import Folder
from floorboard.sources.stored import StoredTable
from tests.awkward import write_edge_case_tables
from tests.tables import write_tables

# The tables are tiny, so more threads and the optimizing JIT compiler would cost more than they save.
FAST_JVM_OPTIONS = (
    "-XX:ActiveProcessorCount=2 -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)
# On a local filesystem, the default checkpoint file manager spawns a process for each file rename.
CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


class Stopped(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.streaming.checkpointFileManagerClass": CHECKPOINT_FILE_MANAGER,
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function mapping a scale factor, such as ``sf0.01``, to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes the given rows as source tables in a new directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def low_crowding_bar(monkeypatch):
    """Lower the skew threshold so the largest groups in the small test tables count as skewed."""
    monkeypatch.setattr(groups, "CROWDED_ROWS", 30)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that injects one crash just before or after the nth upcoming commit."""
    original_commit = Folder.create_text

    def inject_crash(number=1, after=False):
        remaining = number

        def commit_or_crash(folder, name, text):
            nonlocal remaining
            remaining -= 1
            if remaining != 0 or after:
                original_commit(folder, name, text)
            if remaining == 0:
                raise Stopped

        monkeypatch.setattr(Folder, "create_text", commit_or_crash)

    return inject_crash


@pytest.fixture
def traffic(monkeypatch):
    """Track stored table I/O: rows in files opened to be ``read``, and rows ``written``."""
    counts = Counter()
    original_read = StoredTable._read_folders
    original_write = StoredTable._write

    def count_rows(metric, table, folders):
        for folder in folders:
            files = Path(table._folder.child(folder)).glob("*.parquet")
            counts[metric] += sum(pq.read_metadata(file).num_rows for file in files)

    def counted_read(table, folders):
        count_rows("read", table, folders)
        return original_read(table, folders)

    def counted_write(table, *args):
        folders = original_write(table, *args)
        count_rows("written", table, folders.values())
        return folders

    monkeypatch.setattr(StoredTable, "_read_folders", counted_read)
    monkeypatch.setattr(StoredTable, "_write", counted_write)
    return counts
