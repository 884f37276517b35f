"""CLI entry point for `python -m edumart` and `spark-submit`."""

import sys

from edumart.cli import main

if __name__ == "__main__":
    sys.exit(main())
