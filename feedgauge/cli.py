"""Command-line interface with one subcommand per job or analysis, and one option per parameter.

``--as-of`` defaults to the current time. Config dataclass parameters expand to one option per
field, such as ``--detector-factor``. Options can also be read from a file, one per line, with ``@file``;
this keeps passwords out of the process list.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime, timedelta
from importlib import import_module
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from feedgauge import plans
from feedgauge.functions.dates import DateRange
from feedgauge.jobs import (
    alerts,
    archive,
    dashboards,
    experiments,
    ingest,
    models,
    profiles,
    reports,
    retention,
    slices,
)
from feedgauge.operators.experiments.units import Groups
from feedgauge.session import build_session
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.sql import run_sql
from feedgauge.streaming import summaries
from feedgauge.streaming.alerts import (
    start_alerts,
    start_heartbeats,
    start_silence_alerts,
)
from feedgauge.streaming.dashboard import start_today_dashboard
from feedgauge.streaming.ingest import start_feed_ingest
from feedgauge.streaming.queries import await_queries
from feedgauge.streaming.series import start_series

JOBS = (
    ingest.ingest_feed,
    ingest.ingest_messages,
    archive.archive_logs,
    profiles.apply_delivery,
    profiles.upsert_profiles,
    run_sql,
    slices.load_daily_slices,
    slices.backfill_slices,
    slices.correct_slices,
    slices.sync_database_slices,
    reports.publish_kpi_report,
    reports.replay_kpi_reports,
    alerts.check_anomalies,
    alerts.load_series,
    alerts.refresh_series,
    alerts.replay_anomaly_checks,
    experiments.split_users,
    experiments.check_split,
    experiments.score_experiment,
    experiments.bootstrap_experiment,
    experiments.evaluate_register,
    models.explain_ctr,
    models.train_return_model,
    models.score_new_users,
    retention.study_retention,
    dashboards.refresh_feed_dashboard,
    dashboards.refresh_today_dashboard,
    dashboards.refresh_service_dashboard,
    dashboards.update_trailing_audiences,
    start_feed_ingest,
    start_series,
    start_alerts,
    start_heartbeats,
    start_silence_alerts,
    summaries.start_day_totals,
    start_today_dashboard,
    summaries.start_service_audience,
    summaries.start_experiment_summary,
    summaries.start_new_users,
)


def date_range(text: str) -> DateRange:
    """Parse ``FIRST..LAST``. Either bound may be omitted."""
    first, last = (
        date.fromisoformat(bound) if bound else None for bound in text.split("..")
    )
    return DateRange(first, last)


def group_pair(text: str) -> Groups:
    """Parse ``CONTROL,TREATMENT``."""
    control, treatment = map(int, text.split(","))
    return Groups(control, treatment)


def seconds(text: str) -> timedelta:
    """Read a length of time in whole seconds."""
    return timedelta(seconds=int(text))


# Name of the parameter that holds a command's reference time.
_AS_OF_PARAM = "as_of"

# Maps each option type to its parser and the metavar shown in the help text.
_TYPE_PARSERS = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    timedelta: (seconds, "SECONDS"),
    DateRange: (date_range, "FIRST..LAST"),
    Groups: (group_pair, "CONTROL,TREATMENT"),
    Mapping: (json.loads, "JSON"),
}


def analyses() -> list[Callable[..., DataFrame]]:
    """Return the built-in analyses: the public functions defined in each area module of `plans`."""
    modules = [import_module(f"{plans.__name__}.{area}") for area in plans.AREAS]
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="feedgauge", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder, as Parquet",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    _add_commands(subparsers.add_parser, JOBS)
    analysis_parser = subparsers.add_parser(
        "analysis", help="Run a ready-made analysis of a folder of tables."
    )
    _add_commands(
        analysis_parser.add_subparsers(required=True, metavar="NAME").add_parser,
        analyses(),
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected command, then save or preview its DataFrame, or wait for its streaming queries to terminate."""
    result = args.function(spark, **_build_kwargs(args.function, vars(args)))
    if not isinstance(result, DataFrame):
        await_queries(*(result if isinstance(result, list) else [result]))
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def main() -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args)
        except SchemaError as error:
            raise SystemExit(str(error)) from error


def _add_commands(
    add_parser: Callable[..., argparse.ArgumentParser], functions: Iterable[Callable]
) -> None:
    for function in functions:
        description = inspect.getdoc(function)
        subparser = add_parser(
            function.__name__.replace("_", "-"),
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)


def _get_cli_parameters(target: Callable) -> list[tuple[str, type, bool]]:
    """Return (name, type, required) for each parameter that can be set from the command line."""
    hints = get_type_hints(target)
    return [
        (name, arg_type, parameter.default is parameter.empty)
        for name, parameter in inspect.signature(target).parameters.items()
        if (arg_type := _resolve_cli_type(hints[name]))
    ]


def _resolve_cli_type(hint: type) -> type | None:
    candidates = get_args(hint) if isinstance(hint, UnionType) else [hint]
    return next(
        (
            arg_type
            for arg_type in candidates
            if arg_type not in (SparkSession, DataFrame, NoneType)
        ),
        None,
    )


def _is_config_dataclass(arg_type: type) -> bool:
    return is_dataclass(arg_type) and arg_type not in _TYPE_PARSERS


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, prefix: str = ""
) -> None:
    for name, arg_type, required in _get_cli_parameters(target):
        flag = f"--{prefix}{name}".replace("_", "-")
        if _is_config_dataclass(arg_type):
            _add_options(parser, arg_type, f"{name}_")
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            is_list = get_origin(arg_type) is Sequence
            parse, metavar = _TYPE_PARSERS[
                (
                    _resolve_cli_type(get_args(arg_type)[0])
                    if is_list
                    else get_origin(arg_type) or arg_type
                )
            ]
            nargs = "+" if is_list else None
            parser.add_argument(
                flag,
                type=parse,
                metavar=metavar,
                nargs=nargs,
                required=required and name != _AS_OF_PARAM,
            )
            if name == _AS_OF_PARAM:
                now = datetime.now(UTC)
                parser.set_defaults(
                    **{name: now if arg_type is datetime else now.date()}
                )


def _build_kwargs(
    target: Callable, options: Mapping[str, object], prefix: str = ""
) -> dict[str, object]:
    kwargs = {}
    for name, arg_type, _ in _get_cli_parameters(target):
        if _is_config_dataclass(arg_type):
            kwargs[name] = arg_type(**_build_kwargs(arg_type, options, f"{name}_"))
        elif prefix + name in options:
            kwargs[name] = options[prefix + name]
    return kwargs
