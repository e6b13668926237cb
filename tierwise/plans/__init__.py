"""Predefined jobs that run on a data directory.

A job takes a session and a source, and returns a DataFrame. The source is either the directory of
input tables, or `Settings` that specify it along with column mappings, an event type, tier rules
and an as-of date. Jobs that ingest or audit raw tables read every row, regardless of the settings.

Jobs that write tables also take ``out_dir``. Rerunning with the same directory resumes or
overwrites the earlier output. The default is a new directory under ``spark.checkpoint.dir``.

For jobs with exact results, ``sql/<module>/<job>.sql`` is a reference implementation in plain
DuckDB SQL, not designed to scale. The tests compare each job's output with its reference query.
"""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

TOPICS = (
    "reports",
    "ingest",
    "activity",
    "adoption",
    "retention",
    "upkeep",
    "live",
    "estimates",
    "predictions",
    "measures",
)

_SQL_DIR = resources.files(__name__) / "sql"


def get_jobs(topic: str | None = None) -> dict[str, Job]:
    """Return the jobs for one topic, or for all topics, keyed by name."""
    topics = [topic] if topic else TOPICS
    modules = [importlib.import_module(f"{__name__}.{name}") for name in topics]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_sql_statement(job: Job) -> str | None:
    """Return a job's DuckDB reference query, if any, over views named after the input tables."""
    topic = job.__module__.rpartition(".")[2]
    sql_path = _SQL_DIR / topic / f"{job.__name__}.sql"
    return (
        prepend_shared_ctes(sql_path.read_text("utf-8")) if sql_path.is_file() else None
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepend the CTEs shared by all reference queries, such as ``uses``, to ``query``."""
    shared_ctes = (_SQL_DIR / "common_terms.sql").read_text("utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"
