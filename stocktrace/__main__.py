"""Entry point for ``python -m stocktrace`` and ``spark-submit``."""

import sys

from stocktrace.cli import main

sys.exit(main())
