"""CLI entry point for ``python -m citeweave`` and ``spark-submit``."""

import sys

from citeweave.cli import main

sys.exit(main())
