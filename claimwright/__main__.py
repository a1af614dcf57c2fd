"""Entry point for `python -m claimwright`."""

import sys

from claimwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
