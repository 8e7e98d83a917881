"""CLI entry point for `python -m lexiloupe` and spark-submit."""

import sys

from lexiloupe.cli import main

if __name__ == "__main__":
    sys.exit(main())
