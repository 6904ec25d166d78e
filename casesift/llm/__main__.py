"""Entry point for `python -m casesift.llm` and spark-submit."""

import sys

from casesift.catalog import get_module_jobs
from casesift.cli import main
from casesift.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
