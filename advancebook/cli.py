"""Command-line interface to rebuild, update or search the portfolio, and to list or run queries."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from advancebook.operators.search import contains, equals, starts_with
from advancebook.plans.inquiry import inquire
from advancebook.plans.rebuild import rebuild_portfolio
from advancebook.plans.update import update_portfolio
from advancebook.registry import PACKAGES, get_all_queries, get_package_queries
from advancebook.reports.standard import ReportValues
from advancebook.schemas import CLIENT_TEXTS
from advancebook.session import build_session

COMPARISONS = {"equals": equals, "starts_with": starts_with, "contains": contains}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("advancebook").setLevel(logging.INFO)
    arguments.command(arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="advancebook", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    list_parser = subparsers.add_parser("list", help="list the queries")
    list_parser.set_defaults(command=_list_queries)

    run_parser = subparsers.add_parser("run", help="run a query on a folder of tables")
    run_parser.add_argument("query", choices=get_all_queries(), metavar="QUERY")
    run_parser.add_argument(
        "data_dir", help="folder with the input tables, or of a portfolio"
    )
    _add_output_arguments(run_parser)
    run_parser.set_defaults(command=_run_query)

    rebuild_parser = subparsers.add_parser(
        "rebuild", help="rebuild everything from the delimited sources"
    )
    rebuild_parser.add_argument(
        "input_dir", help="folder with the four delimited sources"
    )
    rebuild_parser.add_argument(
        "output_dir", help="folder for the tables, reports and export"
    )
    rebuild_parser.add_argument(
        "--database", default="portfolio", help="database to drop and recreate"
    )
    rebuild_parser.add_argument(
        "--run-id", help="name of the run; give it again to resume after a stop"
    )
    rebuild_parser.set_defaults(command=_run_rebuild)

    update_parser = subparsers.add_parser(
        "update", help="apply the feeds to the stored portfolio"
    )
    update_parser.add_argument(
        "data_dir", help="folder with the feeds and, for a first run, the tables"
    )
    update_parser.add_argument(
        "portfolio_dir", help="folder of the portfolio, as a rebuild wrote it"
    )
    update_parser.add_argument(
        "--database", default="portfolio", help="database to refresh"
    )
    update_parser.set_defaults(command=_run_update)

    inquire_parser = subparsers.add_parser(
        "inquire", help="look clients up in a portfolio, or run its reports"
    )
    inquire_parser.add_argument("portfolio_dir", help="folder of the portfolio")
    for name in COMPARISONS:
        inquire_parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_parse_condition,
            action="append",
            default=[],
            metavar="COLUMN=TEXT",
            help="a condition that the clients must meet; give as many as you like",
        )
    inquire_parser.add_argument(
        "--report", action="append", default=[], help="name of a report to run"
    )
    for name in ("surname", "paternal", "maternal"):
        inquire_parser.add_argument(f"--{name}", help="surname for the cohort reports")
    inquire_parser.add_argument("-k", type=int, help="length of the overall rankings")
    inquire_parser.add_argument(
        "-n", type=int, help="length of the rankings per month or surname"
    )
    _add_output_arguments(inquire_parser)
    inquire_parser.set_defaults(command=_run_inquiry)
    return parser


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the result as Parquet to this unused path"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )


def _parse_condition(condition: str) -> tuple[str, str]:
    column, separator, text = condition.partition("=")
    if not separator or column not in CLIENT_TEXTS:
        raise argparse.ArgumentTypeError(
            f"expected COLUMN=TEXT with one of {CLIENT_TEXTS}"
        )
    return column, text


def _write_or_show(df: DataFrame, path: str | None, num_rows: int) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(num_rows, truncate=False)


def _list_queries(arguments: argparse.Namespace) -> None:
    for package in PACKAGES:
        print(f"{package}:")
        for name, query in get_package_queries(package).items():
            print(f"  {name:32}{query.__doc__.splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    result = get_all_queries()[arguments.query](
        build_session(arguments.master), arguments.data_dir
    )
    _write_or_show(result, arguments.output, arguments.rows)


def _run_rebuild(arguments: argparse.Namespace) -> None:
    totals = rebuild_portfolio(
        build_session(arguments.master),
        arguments.input_dir,
        arguments.output_dir,
        arguments.database,
        arguments.run_id,
    )
    totals.orderBy("table_name", "segment").show(truncate=False)


def _run_update(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    directories = arguments.data_dir, arguments.portfolio_dir
    update_portfolio(spark, *directories, arguments.database).show(truncate=False)


def _run_inquiry(arguments: argparse.Namespace) -> None:
    options = vars(arguments)
    criteria = [
        compare(*pair)
        for name, compare in COMPARISONS.items()
        for pair in options[name]
    ]
    results = inquire(
        build_session(arguments.master),
        arguments.portfolio_dir,
        {"clients": criteria} if criteria else None,
        arguments.report,
        ReportValues(
            **{field.name: options[field.name] for field in fields(ReportValues)}
        ),
    )
    for name, result in results.items():
        print(name)
        _write_or_show(
            result, arguments.output and f"{arguments.output}/{name}", arguments.rows
        )
