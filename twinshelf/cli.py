"""Command-line interface for listing jobs, running a job and querying a warehouse with SQL."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable
from types import UnionType

from twinshelf.plans.directory import get_jobs
from twinshelf.session import create_session
from twinshelf.settings import MatchProfile
from twinshelf.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    """Run a CLI command. Master, memory and checkpoint directory come from `spark-submit` or Spark's defaults."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}\n"
                for name, job in get_jobs().items()
            ),
            end="",
        )
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("twinshelf").setLevel(logging.INFO)
    if args.command == "run":
        job = get_jobs()[args.job]
        try:
            job_kwargs = dict(_parse_setting(job, setting) for setting in args.settings)
        except (TypeError, ValueError) as error:
            parser.error(str(error))
        result_df = job(create_session(), args.data_dir, **job_kwargs)
    else:
        spark = create_session()
        Warehouse(spark, args.warehouse).attach()
        result_df = spark.sql(args.query)

    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="twinshelf", description="Catalog matching and price analysis on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=get_jobs(), metavar="job")
    run_parser.add_argument(
        "data_dir", help="a folder of input tables, or a published warehouse"
    )
    run_parser.add_argument(
        "settings", nargs="*", metavar="name=value", help="further arguments of the job"
    )
    sql_parser = subparsers.add_parser("sql", help="query the tables of a warehouse")
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("query")
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        subparser.add_argument(
            "--output", help="write all rows as Parquet to this new folder instead"
        )
    return parser


def _parse_setting(job: Callable, setting: str) -> tuple[str, object]:
    """Parse a `name=value` job argument, decoding the value as JSON unless the parameter accepts a string."""
    name, _, value = setting.partition("=")
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    if name not in parameters:
        raise ValueError(
            f"{job.__name__} takes {', '.join(parameters) or 'no settings'}, not {name!r}"
        )
    annotation = parameters[name].annotation
    accepted_types = (
        typing.get_args(annotation)
        if isinstance(annotation, UnionType)
        else (annotation,)
    )
    if str in accepted_types:
        return name, value
    return name, (
        MatchProfile(**json.loads(value))
        if MatchProfile in accepted_types
        else json.loads(value)
    )
