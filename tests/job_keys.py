"""Output columns for each job, and row keys for the jobs with exact results."""

from configparser import ConfigParser
from pathlib import Path

_job_config = ConfigParser()
_job_config.read(Path(__file__).with_name("job_columns.ini"))
JOB_COLUMNS = dict(_job_config["columns"])

RESULT_KEY = "record_path result_idx"
EVAL_KEY = "composite_slug benchmark_key"
CELL_KEY = "composite_slug model_key benchmark_key metric_key"
