"""CLI entry point for ``python -m floorboard`` and ``spark-submit``."""

import sys

from floorboard.cli import main

if __name__ == "__main__":
    sys.exit(main())
