"""CLI entry point for ``python -m squadledger`` and ``spark-submit``."""

import sys

from squadledger.cli import main

sys.exit(main())
