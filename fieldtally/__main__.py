"""CLI entry point for `python -m fieldtally` and spark-submit."""

import sys

from fieldtally.cli import main

sys.exit(main())
