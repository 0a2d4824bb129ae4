"""Entry point for ``python -m screenpick`` and ``spark-submit``."""

import sys

from screenpick.cli import main

if __name__ == "__main__":
    sys.exit(main())
