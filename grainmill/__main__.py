"""CLI entry point, also used as the `spark-submit` application file."""

import sys

from grainmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
