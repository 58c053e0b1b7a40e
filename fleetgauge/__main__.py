"""Entry point for ``python -m fleetgauge`` and for ``spark-submit``."""

import sys

from fleetgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
