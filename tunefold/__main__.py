"""Entry point: run ``python -m tunefold JOB DATA_DIR [options]``, or ``spark-submit`` this file with those arguments."""

import sys

from tunefold.cli import main

sys.exit(main())
