"""Entry point for ``python -m glyphmill`` and for spark-submit."""

import sys

from glyphmill.cli import main

sys.exit(main())
