"""Entry point for ``python -m linemill``; can also be passed to ``spark-submit``."""

import sys

from linemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
