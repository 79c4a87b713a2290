"""Test each job against small hand-computed examples covering nulls, ties and boundary values."""

import pytest

from floorboard.catalog import jobs
from tests.comparing import assert_same_rows


@pytest.fixture
def expect(spark, tables):
    """Return a helper that runs a job on source rows and checks its output, filtered by ``where``."""

    def assert_job_output(job_name, expected, where="true", **rows_by_table):
        assert_same_rows(
            jobs()[job_name](spark, tables(**rows_by_table)).filter(where).collect(),
            expected,
        )

    return assert_job_output
