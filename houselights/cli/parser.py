"""Argument parser for the CLI subcommands and their options."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from functools import partial

from houselights.cli import commands
from houselights.days import UNBOUNDED_START
from houselights.defaults import (
    CAMPAIGN_ACTIVITY,
    HISTORY_START,
    MODEL_CUTOFF,
    TIME_ZONE,
)
from houselights.operators.feeds import FEEDS_BY_NAME
from houselights.operators.page_flow import ReportScope
from houselights.plans.jobs import JOBS
from houselights.plans.load_gate import LoadQualityGate
from houselights.plans.nightly import STAGES
from houselights.query_index import get_builtin_queries


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not written NAME=VALUE")
    return name, value


def _add_settings_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--settings",
        help="TOML file of databases, client names and the profile service",
    )


def _add_source_options(parser: ArgumentParser, required: bool = True) -> None:
    _add_settings_options(parser)
    parser.add_argument(
        "--sources", required=required, help="folder of the raw Parquet tables"
    )
    parser.add_argument(
        "--logs",
        help="root of the yyyy/MM/dd log folders, to read instead of the play_log table",
    )
    parser.add_argument(
        "--time-zone",
        default=TIME_ZONE,
        help="zone in which epoch times are cut into days",
    )


def _add_warehouse_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--warehouse", required=required, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--campaign",
        default=CAMPAIGN_ACTIVITY,
        help="activity that the campaign tables follow",
    )
    parser.add_argument(
        "--run-name",
        help="name of this run in the audit records; by default that of the command",
    )


def _add_date_range_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--first", type=int, required=required, help="first day")
    parser.add_argument(
        "--last", type=int, required=required, help="last day, included"
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out",
        help="new Parquet folder for the result; without it the first rows are shown",
    )


def _make_optional(
    add_options: Callable[..., None],
) -> Callable[[ArgumentParser], None]:
    return partial(add_options, required=False)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to its handler in :mod:`.commands`."""
    parser = ArgumentParser(
        prog="houselights",
        description="Days are written yyyyMMdd. None is taken from the clock.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}

    def add_command(
        name: str, handler: Callable, *shared_options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in shared_options:
            add_options(subparser)
        return subparser

    nightly = add_command(
        "nightly", commands.nightly, _add_source_options, _add_warehouse_options
    )
    nightly.add_argument("run_day", type=int)
    nightly.add_argument(
        "--first",
        type=int,
        default=HISTORY_START,
        help="first day that the warehouse should hold",
    )
    nightly.add_argument(
        "--stop-after", choices=STAGES, help="end the run after this stage"
    )

    backfill = add_command(
        "backfill",
        commands.backfill,
        _add_source_options,
        _add_warehouse_options,
        _add_date_range_options,
    )
    backfill.add_argument("job", choices=JOBS)

    gated_load = add_command(
        "gated-load",
        commands.gated_load,
        _add_source_options,
        _add_warehouse_options,
        _add_date_range_options,
    )
    gated_load.add_argument("feed", choices=FEEDS_BY_NAME)
    gated_load.add_argument(
        "--least-good",
        type=int,
        default=LoadQualityGate.least_good_percent,
        help="percent of the candidates",
    )
    gated_load.add_argument(
        "--least-kept",
        type=int,
        default=LoadQualityGate.least_kept_percent,
        help="percent of the stored rows",
    )

    add_command(
        "reload-logs",
        commands.reload_logs,
        _add_source_options,
        _add_warehouse_options,
        _add_date_range_options,
    )
    add_command(
        "top-up-logs",
        commands.top_up,
        _add_source_options,
        _add_warehouse_options,
        _add_date_range_options,
        _add_output_options,
    )
    add_command(
        "check",
        commands.check,
        _make_optional(_add_source_options),
        _add_warehouse_options,
        _add_date_range_options,
    )
    add_command(
        "repair",
        commands.repair,
        _make_optional(_add_source_options),
        _add_warehouse_options,
        _add_date_range_options,
    )
    add_command(
        "reconcile",
        commands.reconcile,
        _add_warehouse_options,
        _make_optional(_add_date_range_options),
        _add_output_options,
    )

    erase = add_command(
        "erase", commands.erase, _add_warehouse_options, _add_output_options
    )
    erase.add_argument("accounts", help="Parquet table with the uuid of each account")

    replay = add_command(
        "replay", commands.replay, _add_warehouse_options, _add_date_range_options
    )
    replay.add_argument("feed", choices=FEEDS_BY_NAME)
    replay.add_argument(
        "--width",
        **key_value_kwargs,
        help="COLUMN=CHARACTERS, as in ip=45; may be repeated",
    )

    publish = add_command(
        "publish",
        commands.publish,
        _add_settings_options,
        _add_warehouse_options,
        _make_optional(_add_date_range_options),
    )
    publish.add_argument(
        "table", help="a table of the warehouse; its copy has the same name"
    )
    publish.add_argument("database", help="a database of the settings file")

    page_report = add_command(
        "page-report",
        commands.page_report,
        _add_source_options,
        _add_date_range_options,
    )
    page_report.add_argument("--out", required=True, help="folder for the report files")
    page_report.add_argument(
        "--target", action="append", help="a key page; may be repeated"
    )
    page_report.add_argument(
        "--platform",
        **key_value_kwargs,
        help="CODE=NAME, as in 9=android; may be repeated",
    )
    page_report.add_argument(
        "--top",
        type=int,
        default=ReportScope.top_n,
        help="ranks to keep before pooling the rest",
    )

    stream = add_command("stream", commands.stream, _add_source_options)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder into which the feeds are delivered"
    )
    stream.add_argument(
        "--out", required=True, help="folder for the job's checkpoint and tables"
    )
    stream.add_argument(
        "--interval",
        help="as in '5 minutes'; without it the job stops when the inbox is read",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in micro-batches of this size per feed",
    )

    compact = add_command("compact", commands.compact)
    compact.add_argument("last_closed_day", type=int)
    compact.add_argument(
        "--first", type=int, default=UNBOUNDED_START, help="first load day to look at"
    )
    compact.add_argument(
        "--out", required=True, help="folder of the play_ingest stream"
    )

    query = add_command(
        "query",
        commands.query,
        _add_source_options,
        _make_optional(_add_warehouse_options),
        _make_optional(_add_date_range_options),
        _add_output_options,
    )
    query.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query.add_argument(
        "--cutoff",
        type=int,
        default=MODEL_CUTOFF,
        help="last day that the models learn from",
    )

    sql = add_command("sql", commands.sql, _add_warehouse_options, _add_output_options)
    sql.add_argument("statement")

    add_command("list", commands.list_queries)
    return parser
