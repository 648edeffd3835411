"""Run one corpus job from the command line: ``python -m tickertone.llm JOB DATA_DIR [options]``."""

from tickertone.__main__ import main
from tickertone.llm import queries

if __name__ == "__main__":
    main(catalogue=queries)
