"""Find the job function of each query name in the library."""
import importlib
import inspect

from tessera.plans.oracles import sql_files

JOB_MODULES = (
    "tessera.plans.airports.jobs",
    "tessera.plans.books.jobs",
    "tessera.plans.broadcast.airtime",
    "tessera.plans.broadcast.jobs",
    "tessera.plans.broadcast.learning",
    "tessera.plans.candy.jobs",
    "tessera.plans.numbers.jobs",
    "tessera.plans.weblogs.jobs",
    "tessera.plans.weblogs.paths",
    "tessera.streaming.jobs",
)


def job_functions() -> dict:
    """Public functions of the job modules whose first two parameters are
    ``(spark, tables_dir)``."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != name or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[fname] = fn
    return found


def reference_cases() -> list[tuple[str, str]]:
    return sorted((name, sql) for name, (_, sql) in sql_files().items())
