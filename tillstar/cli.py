"""Run any job, audit, report or stream from the command line: ``python -m tillstar --help``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.audits import exports as export_audits
from tillstar.audits import layers, profile
from tillstar.audits import staging as staging_audits
from tillstar.audits import star as star_audits
from tillstar.jobs import (
    bulk_files,
    corrections,
    database,
    end_to_end,
    live_stores,
    merge,
    refresh,
    wide_table,
)
from tillstar.jobs import marts as mart_jobs
from tillstar.jobs import staging as staging_jobs
from tillstar.jobs import star as star_jobs
from tillstar.mastering import countries, entities, snowflake, wide_keys
from tillstar.models import forecast, recommendations, repeat_purchase, segments, volume
from tillstar.plans import marts, staged
from tillstar.reports import (
    customers,
    estimates,
    periods,
    products,
    quality,
    stores,
    suppliers,
)
from tillstar.sources import archive
from tillstar.streaming import marts as mart_streams
from tillstar.streaming import staging as staging_stream
from tillstar.streaming import star as star_stream
from tillstar.streaming.runner import ROCKSDB_PROVIDER, STATE_STORE_PROVIDER_CONF

_MODULES = (
    *(
        end_to_end,
        staging_jobs,
        star_jobs,
        mart_jobs,
        wide_table,
        merge,
        refresh,
        corrections,
    ),
    *(database, live_stores, bulk_files, archive),
    *(staging_stream, star_stream, mart_streams),
    *(export_audits, staging_audits, profile, star_audits, layers),
    *(
        staged,
        marts,
        products,
        customers,
        periods,
        stores,
        suppliers,
        quality,
        estimates,
    ),
    *(countries, entities, wide_keys, snowflake),
    *(segments, forecast, volume, repeat_purchase, recommendations),
)

_HELP = {
    "source": "warehouse folder or jdbc: URL to read",
    "target": "warehouse folder to write; by default a new one in spark.checkpoint.dir",
    "folder": "folder of CSV exports",
    "database": "jdbc: URL, or the <name> of the settings spark.tillstar.jdbc.<name>.*",
    "stored_mart": "read the mart as it was last written instead of scanning the sales",
    "wide_keys": "key stores and suppliers by 64 bits instead of CRC-32",
    "trim_text": "strip outer spaces from the staged text and take what is then empty as null",
    "files": "file numbers; by default those in the source's staging table",
    "since": "first day to take sales from, as in 2024-01-31",
    "until": "last day to take sales from",
    "every": "an interval such as '1 minute' to keep running at; by default stop once caught up",
}
_PYTHON_ONLY_PARAMETERS = {"deliveries", "stores"}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    STATE_STORE_PROVIDER_CONF: ROCKSDB_PROVIDER,
}
"""Default Spark settings, applied unless already set in the cluster configuration."""


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Map command names to the public functions that take ``spark`` first and return a DataFrame."""
    return {
        name.replace("_", "-"): function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[0] == "spark"
        and function.__annotations__["return"] == "DataFrame"
    }


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in list(inspect.signature(function).parameters.values())[1:]
        if param.name not in _PYTHON_ONLY_PARAMETERS
    ]


def _option_name(parameter: str, field: str) -> str:
    """Return the option name for a dataclass field, prefixing ``base`` and ``current`` fields to avoid collisions."""
    return f"{parameter}_{field}" if parameter in ("base", "current") else field


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, _option_name(name, field), value)
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, help=_HELP.get(name))
    elif default == ():
        parser.add_argument(
            flag, type=int, nargs="+", default=default, help=_HELP.get(name)
        )
    elif default is False:
        parser.add_argument(flag, action="store_true", help=_HELP.get(name))
    else:
        option_type = str if default is None else type(default)
        parser.add_argument(
            flag,
            type=option_type,
            default=default,
            help=_HELP.get(name, "default: %(default)s"),
        )


def _get_option_value(
    parameter: inspect.Parameter, options: argparse.Namespace
) -> object:
    if dataclasses.is_dataclass(parameter.default):
        field_defaults = dataclasses.asdict(parameter.default)
        values = {
            name: getattr(options, _option_name(parameter.name, name))
            for name in field_defaults
        }
        return dataclasses.replace(parameter.default, **values)
    return getattr(options, parameter.name)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Retail sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_cli_parameters(function):
            _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--output",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to show; default: %(default)s",
        )
        subparser.set_defaults(function=function)
    return parser


def apply_defaults(spark: SparkSession) -> None:
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    kwargs = {
        parameter.name: _get_option_value(parameter, options)
        for parameter in _get_cli_parameters(options.function)
    }
    result = options.function(spark, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tillstar {options.function.__name__}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    apply_defaults(spark)
    spark.sparkContext.setLogLevel("WARN")
    try:
        run(spark, options)
    finally:
        spark.stop()
