"""Command-line interface for corpus jobs: ``python -m crestcast.llm JOB DATA_DIR [options]``."""

import sys

from crestcast.cli import discover_jobs, main
from crestcast.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
