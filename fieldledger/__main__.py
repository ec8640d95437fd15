"""Entry point for ``python -m fieldledger`` and ``spark-submit``."""

import sys

from fieldledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
