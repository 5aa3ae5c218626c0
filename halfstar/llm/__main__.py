"""CLI for corpus jobs: ``python -m halfstar.llm JOB DATA_DIR OUTPUT_DIR [options]``."""

from halfstar.cli import main
from halfstar.llm.queries import JOBS

main(jobs=JOBS)
