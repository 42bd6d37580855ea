"""Entry point for ``python -m roadflow`` and ``spark-submit``."""

import sys

from roadflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
