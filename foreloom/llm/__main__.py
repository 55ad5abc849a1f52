"""Entry point that registers the corpus jobs and runs the foreloom CLI."""

import sys
from importlib import import_module

from foreloom.cli import main

if __name__ == "__main__":
    import_module("foreloom.llm.jobs")
    sys.exit(main())
