"""Command-line entry point: ``python -m tunefold.llm JOB DATA`` runs one corpus job."""

import sys

from tunefold.cli import main
from tunefold.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs={name: getattr(jobs, name) for name in jobs.__all__}))
