"""Command-line interface: ``halfstar JOB DATA_DIR OUTPUT_DIR [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from halfstar import plans, streaming
from halfstar.plans.raw_files import import_archive, import_files
from halfstar.session import build_session
from halfstar.sources.tables import Store

Job = Callable[..., DataFrame]

# Spark's 1 GB default is too small for a local run. This has no effect under spark-submit.
_LOCAL_SPARK_CONF = {"spark.driver.memory": "6g"}


def find_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions whose first parameters are ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name: function for name, function in functions if _is_job(function)
            }
    return dict(sorted(jobs.items()))


def build_parser(jobs: Iterable[Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter.

    Defaults to the ratings jobs and the commands that import raw ratings files.
    """
    parser = argparse.ArgumentParser(
        "halfstar", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    if jobs is None:
        import_parser = _add_subcommand(subparsers, import_files)
        import_parser.add_argument(
            "data_dir", help="the folder to create the tables in"
        )
        import_parser = _add_subcommand(subparsers, import_archive)
        import_parser.add_argument(
            "data_dir", metavar="archive_path", help="the zip file"
        )
        import_parser.add_argument("output_dir", help="the folder for the job's tables")
    for job in jobs or find_jobs().values():
        job_parser = _add_subcommand(subparsers, job)
        job_parser.add_argument("data_dir", help="the folder of the input tables")
        job_parser.add_argument("output_dir", help="the folder for the job's tables")
    return parser


def main(argv: Sequence[str] | None = None, jobs: Iterable[Job] | None = None) -> None:
    """Run a job and show its first rows. If it writes no output, save the result under its name."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    job = options.pop("job")
    data_dir = options.pop("data_dir")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(f"halfstar {job.__name__}", _LOCAL_SPARK_CONF | spark_conf)
    if job is import_files:
        import_files(spark, data_dir, **options)
    elif "output_dir" in inspect.signature(job).parameters:
        job(spark, data_dir, **options).show(truncate=40)
    else:
        table = Store(spark, options.pop("output_dir")).table(job.__name__)
        table.write(job(spark, data_dir, **options)).show(truncate=40)


def _is_job(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return not function.__name__.startswith("_") and leading_params == [
        "spark",
        "data_dir",
    ]


def _add_subcommand(subparsers, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    job_parser = subparsers.add_parser(
        job.__name__, help=summary, description=description
    )
    job_parser.set_defaults(job=job)
    job_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = f"--{parameter.name.replace('_', '-')}"
            kwargs = _argparse_kwargs(parameter.annotation) | {
                "help": "default: %(default)s"
            }
            job_parser.add_argument(flag, default=parameter.default, **kwargs)
    return job_parser


def _argparse_kwargs(annotation) -> dict:
    """Return ``add_argument`` kwargs for ``bool``, ``T``, ``T | None`` or ``Sequence[T]``."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    value_type = next(iter(get_args(annotation)), annotation)
    return {
        "type": value_type,
        "nargs": "+" if get_origin(annotation) is Sequence else None,
    }
