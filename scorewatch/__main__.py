"""Entry point for ``python -m scorewatch`` and ``spark-submit``."""

import sys

from scorewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
