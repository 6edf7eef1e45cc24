"""Medallion pipeline: load source CSV files through bronze and silver into both gold datasets."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderlake.config import (
    STORED_LAYERS,
    LakeConfig,
    UnknownLayerError,
    resolve_layer_path,
)
from orderlake.functions.dates import utc_now
from orderlake.operators.upsert import has_unique_keys
from orderlake.plans.bronze import ingest_delivery
from orderlake.plans.gold import SilverChange, publish_customers, publish_sales
from orderlake.plans.result import LayerResult
from orderlake.plans.silver import merge_into_silver, seed_silver, unmerged_bronze
from orderlake.schema import LINE_KEY
from orderlake.sources.table import PartitionedTable, get_scan_version

log = logging.getLogger(__name__)


def run_medallion(
    spark: SparkSession,
    config: LakeConfig,
    run_time: datetime | None = None,
    first_layer: str = "bronze",
    full_refresh: bool = False,
    on_layer_done: Callable[[str, LayerResult], None] | None = None,
) -> dict[str, LayerResult]:
    """Build each layer from its stored upstream data, starting at `first_layer`, and return the results by layer name.

    Handles initial loads, incremental runs and restarts. Only new or changed data is processed: source files for
    bronze, bronze partitions for silver, and orders and customers for gold. `full_refresh` reprocesses all of bronze
    through silver and gold, which is required after the cleaning rules change. `on_layer_done` is called after
    each layer and may raise to abort the run, for example on failed quality checks. Failures are logged and
    re-raised, and downstream layers are skipped, so they retain the data from the last complete run.
    """
    if first_layer not in STORED_LAYERS:
        raise UnknownLayerError(
            f"a run starts at one of {', '.join(STORED_LAYERS)}, not at {first_layer!r}"
        )
    run_time = run_time or utc_now()
    tables = {layer: config.table(spark, layer) for layer in STORED_LAYERS}
    results: dict[str, LayerResult] = {}
    prev_silver_version: str | None = None

    def build_bronze(table: PartitionedTable) -> LayerResult:
        return ingest_delivery(
            table,
            resolve_layer_path(config.paths, "raw"),
            config.csv,
            run_time,
            config.stored_keys_unique,
        )

    def build_silver(table: PartitionedTable) -> LayerResult:
        nonlocal prev_silver_version
        bronze_scan_df, metadata = tables["bronze"].state()
        bronze_keys_unique = config.stored_keys_unique or has_unique_keys(
            metadata, (LINE_KEY,)
        )
        table.recover()
        if bronze_keys_unique and not table.exists():
            return seed_silver(table, bronze_scan_df, run_time)
        if bronze_keys_unique and not full_refresh:
            silver_df, metadata = table.state()
            prev_silver_version, bronze_scan_df = metadata.get(
                "version"
            ), unmerged_bronze(tables["bronze"], bronze_scan_df, silver_df)
        return merge_into_silver(
            table,
            bronze_scan_df,
            run_time,
            config.stored_keys_unique,
            prev_silver_version is not None,
        )

    @cache
    def get_silver_state() -> tuple[DataFrame, SilverChange | None]:
        result = results.get("silver")
        silver_df, affected_ids_df = (
            (result.read(), result.affected)
            if result
            else (tables["silver"].read(), None)
        )
        return silver_df, (
            None
            if full_refresh
            else SilverChange(
                prev_silver_version, get_scan_version(silver_df), affected_ids_df
            )
        )

    def build_gold_sales(table: PartitionedTable) -> LayerResult:
        silver_df, change = get_silver_state()
        return publish_sales(table, silver_df, tables["silver"].path, run_time, change)

    def build_gold_customers(table: PartitionedTable) -> LayerResult:
        silver_df, change = get_silver_state()
        return publish_customers(
            table, silver_df, tables["silver"].path, config.windows, run_time, change
        )

    jobs = {
        "bronze": build_bronze,
        "silver": build_silver,
        "gold_sales": build_gold_sales,
        "gold_customers": build_gold_customers,
    }
    for layer in STORED_LAYERS[STORED_LAYERS.index(first_layer) :]:
        log.info("building %s at %s", layer, tables[layer].path)
        try:
            results[layer] = jobs[layer](tables[layer])
            if on_layer_done:
                on_layer_done(layer, results[layer])
        except Exception:
            log.exception("the run stopped at %s; run it again to finish", layer)
            raise
    log.info("all layers are up to date")
    return results
