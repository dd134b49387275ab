"""CLI entry point for `python -m gradehouse` and spark-submit."""

import sys

from gradehouse.cli import main

sys.exit(main())
