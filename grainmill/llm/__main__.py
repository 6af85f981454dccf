"""CLI entry point for the corpus jobs: `python -m grainmill.llm JOB DATA_DIR [options]`."""

import sys

from grainmill.cli import main
from grainmill.jobs import discover_jobs
from grainmill.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
