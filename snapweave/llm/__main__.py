"""Run a corpus job from the command line: ``python -m snapweave.llm JOB SOURCE_DIR``."""

from snapweave.cli import main
from snapweave.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
