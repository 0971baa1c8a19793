"""Entry point for `python -m storepulse` and `spark-submit`."""

import sys

from storepulse.cli import main

sys.exit(main())
