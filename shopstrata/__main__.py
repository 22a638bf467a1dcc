"""Entry point for ``python -m shopstrata`` and ``spark-submit``."""

import sys

from shopstrata.cli import main

sys.exit(main())
