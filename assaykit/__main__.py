"""Entry point for ``python -m assaykit`` and ``spark-submit``."""

import sys

from assaykit.cli import main

if __name__ == "__main__":
    sys.exit(main())
