"""CLI for the corpus jobs: ``python -m ogive.llm list``, ``describe JOB`` and ``run JOB DATA OUTPUT``."""

from ogive.__main__ import main
from ogive.llm import queries
from ogive.plans import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
