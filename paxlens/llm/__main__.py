"""CLI entry point for corpus jobs: ``python -m paxlens.llm <job> --data-dir DIR``."""

from paxlens.catalog import discover_jobs
from paxlens.cli import main
from paxlens.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
