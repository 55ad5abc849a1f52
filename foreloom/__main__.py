"""Entry point for ``python -m foreloom``."""

import sys

from foreloom.cli import main

sys.exit(main())
