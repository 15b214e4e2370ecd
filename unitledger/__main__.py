"""Entry point for ``python -m unitledger`` and ``spark-submit``."""

import sys

from unitledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
