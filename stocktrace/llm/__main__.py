"""Run one corpus job from the command line: ``python -m stocktrace.llm JOB --data FOLDER``."""

import sys

from stocktrace.cli import main
from stocktrace.llm import jobs
from stocktrace.plans.registry import get_module_jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
