"""Entry point for ``python -m tenderlake`` and ``spark-submit``."""

import sys

from tenderlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
