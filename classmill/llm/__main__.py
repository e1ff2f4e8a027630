"""Run a corpus job from the command line: ``python -m classmill.llm --help``."""

from classmill.cli import main
from classmill.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
