"""Entry point for `python -m tierlens` and `spark-submit`."""

import sys

from tierlens.cli.main import main

sys.exit(main())
