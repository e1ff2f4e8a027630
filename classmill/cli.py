"""Run a classmill job. The cluster and other Spark settings come from spark-submit."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from classmill.catalog import JOBS
from classmill.session import start_session

Job = Callable[..., object]

_OPTION_HELP = {
    "output": "the folder for models, tables and reports (default: a new one in the shared folder)",
    "model_dir": "the output folder of the training whose model is to be used",
    "train": "the labeled files, folders or glob patterns (default: train/ and train.*)",
    "score": "the unlabeled files, folders or glob patterns (default: all that are not labeled)",
    "pattern": "read only the files whose name matches this glob; the others are reported",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the command line, run the selected job, and show the first rows of the result."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("classmill").setLevel(logging.INFO)

    job = jobs[options.job]
    kwargs = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_job_parameters(job)
    }
    spark = start_session(f"classmill {options.job}")
    result = job(spark, options.data_dir, **kwargs)
    result_df = result if isinstance(result, DataFrame) else result.trials
    if options.result:
        result_df.write.parquet(options.result)
        result_df = spark.read.parquet(options.result)
    if options.show:
        result_df.show(options.show)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per parameter or settings field."""
    parser = argparse.ArgumentParser(prog="classmill", description=__doc__)
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.add_argument("data_dir", help="the folder of the input tables or files")
        command.add_argument(
            "--result", help="a new folder for the returned table, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=10, help="rows to print (default: 10)"
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(command, field.name, field.type, default)
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    """Add an option for a boolean, number, string or list. Other types keep their default."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    kwargs = {"type": annotation}
    if origin is Literal:
        kwargs = {"type": str, "choices": type_args}
    elif origin is UnionType:
        kwargs = {"type": type_args[0]}
    elif origin in (tuple, Sequence):
        kwargs = {"type": type_args[0], "nargs": "+"}
    flag = f"--{name.replace('_', '-')}"
    display_default = "the job's own list" if default == () else default
    help_text = _OPTION_HELP.get(name, f"default: {display_default}")
    if annotation is bool:
        command.add_argument(
            flag, help=help_text, action=argparse.BooleanOptionalAction
        )
    elif kwargs["type"] in (int, float, str):
        command.add_argument(flag, help=help_text, **kwargs)
    command.set_defaults(**{name: default})


def _resolve_argument(parameter: inspect.Parameter, options: argparse.Namespace):
    if not dataclasses.is_dataclass(parameter.default):
        return getattr(options, parameter.name)
    fields = {
        name: getattr(options, name) for name in dataclasses.asdict(parameter.default)
    }
    return dataclasses.replace(parameter.default, **fields)
