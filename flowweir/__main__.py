"""Entry point for ``python -m flowweir``."""

import sys

from flowweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
