"""Entry point for ``python -m cartwheel`` and ``spark-submit``."""

import sys

from cartwheel.cli import main

if __name__ == "__main__":
    sys.exit(main())
