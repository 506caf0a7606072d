"""Run one corpus job by name: ``python -m overbank.llm near_duplicates --data <folder of tables>``."""

from overbank.cli import main
from overbank.llm import jobs
from overbank.plans.registry import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
