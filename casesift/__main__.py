"""Entry point for `python -m casesift` and spark-submit."""

import sys

from casesift.cli import main

if __name__ == "__main__":
    sys.exit(main())
