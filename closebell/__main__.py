"""Entry point for `python -m closebell` and `spark-submit`."""

import sys

from closebell.cli import main

if __name__ == "__main__":
    sys.exit(main())
