"""Entry point for ``python -m halfstar`` and ``spark-submit``."""

import sys

from halfstar.cli import main

if __name__ == "__main__":
    sys.exit(main())
