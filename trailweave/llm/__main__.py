"""Run a corpus job: ``python -m trailweave.llm JOB SOURCE [options]``."""

from collections.abc import Sequence

from trailweave.command_line import run_job
from trailweave.jobs import find_jobs_in_modules
from trailweave.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    run_job("trailweave.llm", find_jobs_in_modules([queries]), argv)


if __name__ == "__main__":
    main()
