"""Entry point for `python -m loanlens`."""

import sys

from loanlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
