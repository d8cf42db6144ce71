"""Entry point for ``python -m crestcast`` and ``spark-submit``."""

import sys

from crestcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
