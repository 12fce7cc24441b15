"""Entry point for ``python -m tillscore`` and ``spark-submit tillscore/__main__.py``."""

import sys

from tillscore.cli import main

if __name__ == "__main__":
    sys.exit(main())
