"""Entry point for ``python -m boxmart`` and spark-submit."""

import sys

from boxmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
