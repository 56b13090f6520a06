"""Command-line interface. Run ``python -m linetally``, or pass ``linetally/__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from linetally.jobs.monthly_report import DEFAULT_RULES, MonthlyReport, ReportRules
from linetally.plans.billing.pricing import PricePolicy
from linetally.registry import runners
from linetally.session import build_session
from linetally.sources.catalog import MissingInputError
from linetally.sources.schemas import MEASURES
from linetally.sources.sinks import replace_table

# Query-specific options of `run`. Each name matches the runner parameter it is passed to.
_QUERY_OPTIONS = (
    "database",
    "table_prefix",
    "restated_prefix",
    "day",
    "month",
    "close_id",
    "rules",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    arguments.rules = _rules(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("linetally").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (MissingInputError, argparse.ArgumentError) as error:
        print(f"linetally: {error}", file=sys.stderr)
        return 1
    return 0


def _list_queries(arguments: argparse.Namespace) -> None:
    sys.stdout.write(
        "".join(f"{name:36}{runner.__doc__}\n" for name, runner in runners().items())
    )


def _run_query(arguments: argparse.Namespace) -> None:
    runner = runners()[arguments.query]
    runner_params = inspect.signature(runner).parameters
    options = {
        name: getattr(arguments, name)
        for name in _QUERY_OPTIONS
        if getattr(arguments, name)
    }
    for name in options.keys() - runner_params.keys():
        option = (
            "the report's rules" if name == "rules" else f"--{name.replace('_', '-')}"
        )
        raise argparse.ArgumentError(None, f"{arguments.query} does not take {option}")
    writes_tables = "output_dir" in runner_params
    if writes_tables:
        options["output_dir"] = arguments.output
    result = runner(_create_session(arguments), arguments.data, **options)
    if arguments.output and not writes_tables:
        result = replace_table(result, f"{arguments.output}/{arguments.query}")
    result.show(arguments.rows, truncate=40)


def _run_report(arguments: argparse.Namespace) -> None:
    rules = arguments.rules or DEFAULT_RULES
    report = MonthlyReport(
        _create_session(arguments),
        arguments.database,
        arguments.output,
        arguments.table_prefix,
        rules,
    )
    report.run().show(truncate=False)


def _rules(arguments: argparse.Namespace) -> ReportRules | None:
    """Build the report rules from command-line overrides, or return None if there are none."""

    def get_overrides(config_cls: type) -> dict:
        values = {
            field.name: getattr(arguments, field.name, None)
            for field in fields(config_cls)
        }
        overrides = {name: value for name, value in values.items() if value is not None}
        return {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        }

    price_overrides = get_overrides(PricePolicy)
    rule_overrides = get_overrides(ReportRules)
    if "weights" in rule_overrides:
        rule_overrides["weights"] = dict(zip(MEASURES, rule_overrides["weights"]))
    return (
        ReportRules(PricePolicy(**price_overrides), **rule_overrides)
        if price_overrides or rule_overrides
        else None
    )


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        arguments.local, dict(setting.partition("=")[::2] for setting in arguments.conf)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linetally", description="Client, billing and usage analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    rules = common.add_argument_group("rules of the monthly report")
    rules.add_argument(
        "--discount",
        type=Decimal,
        help="the factor for returning contracts (default: 0.93)",
    )
    rules.add_argument(
        "--surcharge",
        type=Decimal,
        help="the factor for unlimited offers (default: 1.15)",
    )
    rules.add_argument(
        "--unlimited-phrase",
        help="what marks an offer as unlimited (default: datos ilimitados)",
    )
    rules.add_argument(
        "--age-cuts",
        type=int,
        nargs="+",
        help="the ages that open a new band (default: 26 41 66)",
    )
    rules.add_argument(
        "--weekend", type=int, nargs="+", help="its ISO weekdays (default: 5 6 7)"
    )
    rules.add_argument(
        "--weights",
        type=float,
        nargs=4,
        help="of data, messages, mobile and landline minutes",
    )
    rules.add_argument(
        "--threshold-mb",
        type=int,
        help="what a band's top three must reach (default: 20480)",
    )

    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    run = commands.add_parser(
        "run", parents=[common], help="run one query on a folder of Parquet tables"
    )
    run.add_argument(
        "query", choices=runners(), metavar="QUERY", help="a name from `list`"
    )
    run.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    run.add_argument(
        "--output",
        help="the folder for the query's tables or, if it keeps none, for its result",
    )
    run.add_argument(
        "--rows", type=int, default=20, help="how many rows to show (default: 20)"
    )
    run.add_argument(
        "--database", help="the database of load_catalog_tables or report_restatement"
    )
    run.add_argument(
        "--table-prefix", help="text that the names of the core tables in it begin with"
    )
    run.add_argument(
        "--restated-prefix",
        help="text that report_restatement puts before its own tables' names",
    )
    run.add_argument(
        "--month",
        metavar="YYYY-MM",
        help="the current month of approx_returning_clients",
    )
    run.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the one day that client_day_table_write reloads",
    )
    run.add_argument(
        "--close-id",
        help="the name of the close that invoice_month_rollover starts or resumes",
    )
    run.set_defaults(command=_run_query)

    report = commands.add_parser(
        "report", parents=[common], help="run the monthly report on catalog tables"
    )
    report.add_argument(
        "--database",
        help="the database of the five core tables (default: the current one)",
    )
    report.add_argument(
        "--table-prefix", default="", help="text that the tables' names begin with"
    )
    report.add_argument(
        "--output", required=True, help="the folder for the ten results"
    )
    report.set_defaults(command=_run_report)
    return parser
