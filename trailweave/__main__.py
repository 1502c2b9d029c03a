"""Run a map job: ``python -m trailweave JOB SOURCE [options]``."""

from collections.abc import Sequence

from trailweave.command_line import run_job
from trailweave.jobs import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_job("trailweave", discover_jobs(), argv)


if __name__ == "__main__":
    main()
