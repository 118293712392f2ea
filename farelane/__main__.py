"""Entry point for `python -m farelane` and spark-submit."""

import sys

from farelane.cli import main

sys.exit(main())
