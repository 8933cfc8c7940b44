"""Run a job: ``python -m mealgrid.llm <job> --data-dir <folder> [options]``."""

from mealgrid.cli import main
from mealgrid.llm import queries
from mealgrid.registry import find_module_jobs

if __name__ == "__main__":
    main(jobs=find_module_jobs(queries))
