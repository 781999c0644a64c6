"""Entry point for `python -m martmill` and spark-submit."""

import sys

from martmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
