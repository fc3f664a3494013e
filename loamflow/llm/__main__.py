"""The command line of the corpus jobs: ``python -m loamflow.llm JOB DATA_DIR [options]``."""

from loamflow.cli import main
from loamflow.llm import jobs
from loamflow.plans.catalog import find_module_jobs

main(offered=find_module_jobs(jobs, "spark", "data_dir"))
