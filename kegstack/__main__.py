"""The entry point for ``python -m kegstack`` and for ``spark-submit``."""

import sys

from kegstack.cli import main

if __name__ == "__main__":
    sys.exit(main())
