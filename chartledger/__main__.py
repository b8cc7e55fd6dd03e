"""CLI entry point. Run `python -m chartledger` or pass this file to spark-submit."""

import sys

from chartledger.cli import main

sys.exit(main())
