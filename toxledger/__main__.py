"""Entry point for ``python -m toxledger`` and ``spark-submit``."""

import sys

from toxledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
