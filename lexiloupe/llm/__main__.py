"""CLI entry point for `python -m lexiloupe.llm` and spark-submit."""

import sys

from lexiloupe.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
