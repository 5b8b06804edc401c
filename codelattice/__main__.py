"""CLI entry point: run ``python -m codelattice`` or pass this file to ``spark-submit``."""

import sys

from codelattice.cli import main

if __name__ == "__main__":
    sys.exit(main())
