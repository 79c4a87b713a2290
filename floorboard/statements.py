"""Reference SQL statements that define each job's expected output, in DuckDB's dialect.

Each statement is stored next to its job as ``<name>.sql`` and can include another as ``${name}``.
They use naive row-level joins so that they share no optimizations with the Spark code they verify.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _expand_template(name: str) -> str:
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {n: f"(\n{_expand_template(n)})" for n in template.get_identifiers()}
    )


def has_statement(name: str) -> bool:
    """Return whether the job has a reference SQL statement. Models and estimates have none."""
    return name in _files()


def load_statement(name: str) -> str:
    """Return a self-contained query. Source tables must be registered as views of the same name."""
    return f"{_expand_template('conformed_tables')}SELECT * FROM (\n{_expand_template(name)})"
