"""Entry point for ``python -m regsnap`` and ``spark-submit``."""

import sys

from regsnap.cli import main

if __name__ == "__main__":
    sys.exit(main())
