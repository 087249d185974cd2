"""Entry point for ``python -m gridtide`` and for ``spark-submit``."""

import sys

from gridtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
