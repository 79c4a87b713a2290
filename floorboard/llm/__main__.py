"""CLI entry point for the corpus jobs: ``python -m floorboard.llm``."""

from collections.abc import Sequence

from floorboard.catalog import discover_jobs
from floorboard.cli import build_parser, run_command
from floorboard.llm import jobs
from floorboard.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write or show its result."""
    commands = discover_jobs(jobs)
    args = build_parser(commands).parse_args(argv)
    run_command(build_session(f"floorboard {args.job}"), commands[args.job], args)


if __name__ == "__main__":
    main()
