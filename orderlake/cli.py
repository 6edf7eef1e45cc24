"""Build, check, inspect and export a lake of sales order lines."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.config import STORED_LAYERS, LakeConfig, resolve_layer_path
from orderlake.logs import logging_to
from orderlake.operators.compaction import compact
from orderlake.plans.export import export_layers
from orderlake.plans.inspection import inspect_layer, preview
from orderlake.plans.medallion import run_medallion
from orderlake.plans.retention import LOAD_DAY_LAYOUT, erase_dormant_customers
from orderlake.plans.rollback import roll_back_load
from orderlake.reports import REPORTS, Lake
from orderlake.schema import LINE_KEY
from orderlake.session import start_session
from orderlake.sources.csv_files import CsvDialect
from orderlake.sources.datasets import write_dataset
from orderlake.sources.deliveries import infer_delivery_schema, stream_deliveries
from orderlake.sources.scratch import release_scratch
from orderlake.sources.table import PartitionedTable
from orderlake.streaming.layers import start_bronze
from orderlake.streaming.runner import StreamSettings

Command = Callable[[SparkSession, LakeConfig, argparse.Namespace], None]


def run_command(
    spark: SparkSession, config: LakeConfig, args: argparse.Namespace
) -> None:
    """Take the new CSV files through bronze and silver and bring both gold datasets up to date."""
    run_medallion(
        spark, config, first_layer=args.from_layer, full_refresh=args.full_refresh
    )


def stream_command(
    spark: SparkSession, config: LakeConfig, args: argparse.Namespace
) -> None:
    """Merge the CSV files that land in the raw folder into bronze, each file once."""
    raw_path = resolve_layer_path(config.paths, "raw")
    schema = infer_delivery_schema(spark, raw_path, config.csv)
    records_df = stream_deliveries(
        spark, raw_path, schema, config.csv, args.files_per_batch
    )
    stream_settings = StreamSettings(args.progress, args.interval)
    parse_options = config.csv.date_format, config.csv.column_types.get(LINE_KEY)
    start_bronze(
        records_df, config.table(spark, "bronze"), stream_settings, *parse_options
    ).awaitTermination()


def inspect_command(
    spark: SparkSession, config: LakeConfig, args: argparse.Namespace
) -> None:
    """Print the schema, shape, null counts and first rows of a layer or of any dataset."""
    preview_df = preview(spark, config.paths, args.layer, args.path, args.rows)
    _show(
        inspect_layer(spark, config.paths, args.layer, args.path).drop("layer"),
        len(preview_df.columns),
    )
    _show(preview_df, args.rows)


def export_command(
    spark: SparkSession, config: LakeConfig, args: argparse.Namespace
) -> None:
    """Write layers as fully quoted CSV."""
    paths = {layer: resolve_layer_path(config.paths, layer) for layer in args.layers}
    dialect = CsvDialect(args.header, args.delimiter, args.null_marker)
    export_layers(
        spark, paths, args.output, dialect, args.single_file, args.preview_rows
    )


def compact_command(
    spark: SparkSession, config: LakeConfig, args: argparse.Namespace
) -> None:
    """Merge the small files in a layer's partitions."""
    compact(config.table(spark, args.layer), args.rows_per_file)


def withdraw_command(
    spark: SparkSession, config: LakeConfig, args: argparse.Namespace
) -> None:
    """Take one day's load out of all layers again."""
    _show(roll_back_load(spark, config, args.day).groupBy("action").count(), 2)


def erase_command(
    spark: SparkSession, config: LakeConfig, args: argparse.Namespace
) -> None:
    """Erase the id, name and postal code of customers without an order in the retention period."""
    archive_table = (
        PartitionedTable(spark, args.archive, LOAD_DAY_LAYOUT) if args.archive else None
    )
    erase_dormant_customers(spark, config, archive_table, args.retention_days)


def report_command(
    spark: SparkSession, config: LakeConfig, args: argparse.Namespace
) -> None:
    """Run an audit, report or model on the lake and print its first rows."""
    result_df = REPORTS[args.name](Lake(spark, config))
    _show(
        write_dataset(result_df, args.output) if args.output else result_df, args.rows
    )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments. The result's `command` attribute is the subcommand handler."""
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    parser.add_argument(
        "--config",
        default="config/lake.yaml",
        help="the lake's configuration (default: %(default)s)",
    )
    parser.add_argument(
        "--reference-date", type=date.fromisoformat, help="overrides the configured one"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING", "ERROR")
    )
    parser.add_argument(
        "--log-dir", help="also keep a log file of the call in this folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", run_command)
    run_parser.add_argument(
        "--from-layer",
        default="bronze",
        choices=STORED_LAYERS,
        help="leave the earlier layers as stored",
    )
    run_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="clean all of bronze again, not only what changed",
    )

    stream_parser = add_command("stream", stream_command)
    stream_parser.add_argument(
        "--progress",
        required=True,
        help="the shared folder in which the stream saves its progress",
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    inspect_parser = add_command("inspect", inspect_command)
    inspect_parser.add_argument(
        "--layer",
        default="silver",
        help="a name under data_paths (default: %(default)s)",
    )
    inspect_parser.add_argument(
        "--path", help="a Parquet or .csv dataset to read instead of the layer"
    )
    inspect_parser.add_argument("--rows", type=int, default=50)

    export_parser = add_command("export", export_command)
    export_parser.add_argument(
        "--layers", nargs="+", default=STORED_LAYERS, choices=STORED_LAYERS
    )
    export_parser.add_argument(
        "--output",
        default="exports",
        help="gets a folder per layer (default: %(default)s)",
    )
    export_parser.add_argument(
        "--header", action=argparse.BooleanOptionalAction, default=True
    )
    export_parser.add_argument("--delimiter", default=",")
    export_parser.add_argument(
        "--null-marker", default="", help="tells null from empty text"
    )
    export_parser.add_argument(
        "--single-file",
        action="store_true",
        help="for small layers: one task writes all rows",
    )
    export_parser.add_argument("--preview-rows", type=int, default=10)

    compact_parser = add_command("compact", compact_command)
    compact_parser.add_argument("--layer", default="silver", choices=STORED_LAYERS)
    compact_parser.add_argument("--rows-per-file", type=int)

    withdraw_parser = add_command("withdraw", withdraw_command)
    withdraw_parser.add_argument(
        "day", type=date.fromisoformat, help="the day of the load, in UTC"
    )

    erase_parser = add_command("erase-dormant", erase_command)
    erase_parser.add_argument(
        "--retention-days",
        type=int,
        required=True,
        help="counted back from the reference date",
    )
    erase_parser.add_argument(
        "--archive",
        help="a table of delivered records by load_day to erase them from as well",
    )

    report_parser = add_command("report", report_command)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of %(choices)s"
    )
    report_parser.add_argument(
        "--output", help="store the whole result as Parquet in this folder"
    )
    report_parser.add_argument("--rows", type=int, default=50)
    return parser.parse_args(argv)


def load_config(args: argparse.Namespace) -> LakeConfig:
    """Load the configuration file and apply command-line overrides."""
    config = LakeConfig.from_yaml(args.config)
    if args.reference_date:
        return replace(
            config, windows=replace(config.windows, reference_date=args.reference_date)
        )
    return config


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = parse_arguments(argv)
    config = load_config(args)
    with logging_to(args.log_level, args.log_dir), start_session(
        config.session
    ) as spark:
        try:
            args.command(spark, config, args)
        finally:
            release_scratch(spark)


def _show(df: DataFrame, num_rows: int) -> None:
    df.show(num_rows, truncate=False)
