"""CLI entry point for ``python -m fieldgauge`` and ``spark-submit``."""

import sys

from fieldgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
