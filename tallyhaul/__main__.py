"""Entry point for ``python -m tallyhaul``."""

import sys

from tallyhaul.cli import main

sys.exit(main())
