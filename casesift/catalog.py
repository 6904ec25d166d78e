"""Job discovery and loading of the reference SQL that defines a job's expected output."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from casesift.plans.acquisition import jobs as acquisition
from casesift.plans.cohort import jobs as cohort
from casesift.plans.drugs import names, severity, signals
from casesift.plans.evaluation import jobs as evaluation
from casesift.plans.ingestion import jobs as ingestion
from casesift.plans.modeling import studies, training
from casesift.plans.quality import jobs as quality
from casesift.plans.triage import jobs as triage
from casesift.streaming import intake, monitors

Job = Callable[..., DataFrame]

# Every public function in these modules is a job.
JOB_MODULES = (
    acquisition,
    ingestion,
    quality,
    cohort,
    training,
    studies,
    evaluation,
    triage,
    names,
    severity,
    signals,
    intake,
    monitors,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }


def has_sql(name: str) -> bool:
    """Check whether `<name>.sql` exists in the package."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the DuckDB query in `<name>.sql`, expanding each `{{other}}` placeholder into a subquery.

    The query reads the tables in the data directory.
    """
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
