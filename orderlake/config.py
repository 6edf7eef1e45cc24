"""Lake configuration: layer storage paths and pipeline settings."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from orderlake.operators.recency import WINDOW_DAYS, RecencyWindows
from orderlake.schema import DAY_PARTITION_COLUMNS, REFERENCE_DATE
from orderlake.session import SessionSettings
from orderlake.sources.deliveries import DeliveryFormat
from orderlake.sources.table import BY_DAY, BY_SEGMENT, PartitionedTable

STORED_LAYERS = ("bronze", "silver", "gold_sales", "gold_customers")
LAYERS = ("raw", *STORED_LAYERS)


class UnknownLayerError(ValueError):
    """Raised when no path is configured for a layer."""


def resolve_layer_path(
    paths: Mapping[str, str], layer: str, override_path: str | None = None
) -> str:
    """Return `override_path` if given, otherwise the configured path of `layer`."""
    if override_path:
        return override_path
    if layer not in paths:
        raise UnknownLayerError(
            f"unknown layer {layer!r}; configured are {', '.join(paths)}"
        )
    return paths[layer]


@dataclass(frozen=True)
class LakeConfig:
    """Everything a run needs. `config/lake.yaml` explains each setting."""

    paths: Mapping[str, str]
    csv: DeliveryFormat = field(default_factory=DeliveryFormat)
    windows: RecencyWindows = field(default_factory=RecencyWindows)
    partition_columns: tuple[str, ...] = DAY_PARTITION_COLUMNS
    success_markers: bool = True
    checksum_files: bool = False
    stored_keys_unique: bool = False
    session: SessionSettings = field(default_factory=SessionSettings)

    def __post_init__(self) -> None:
        if not self.partition_columns or not set(self.partition_columns) <= set(
            DAY_PARTITION_COLUMNS
        ):
            raise ValueError(
                f"partition_columns must be among {DAY_PARTITION_COLUMNS}, not {self.partition_columns}"
            )
        layer_dirs = sorted(path.rstrip("/") + "/" for path in self.paths.values())
        for current_dir, next_dir in zip(layer_dirs, layer_dirs[1:]):
            if next_dir.startswith(current_dir):
                raise ValueError(
                    f"every layer needs a folder of its own, but {next_dir} lies in {current_dir}"
                )

    @classmethod
    def under(cls, root: str, **settings: Any) -> "LakeConfig":
        """Create a config that stores each layer at `<root>/<layer>`."""
        return cls(
            {layer: f"{root.rstrip('/')}/{layer}" for layer in LAYERS}, **settings
        )

    @classmethod
    def from_mapping(cls, raw_config: Mapping[str, Any]) -> "LakeConfig":
        """Build a config from the `data_paths`, `csv`, `etl` and `spark` sections. Unknown settings raise an error."""
        etl_settings = dict(raw_config.get("etl") or {})
        spark_settings = dict(raw_config.get("spark") or {})
        windows = RecencyWindows(
            reference_date=date.fromisoformat(
                str(etl_settings.pop("reference_date", REFERENCE_DATE))
            ),
            days=dict(etl_settings.pop("window_days", WINDOW_DAYS)),
            bounded=etl_settings.pop("bounded_windows", False),
        )
        etl_settings["partition_columns"] = tuple(
            etl_settings.get("partition_columns", DAY_PARTITION_COLUMNS)
        )
        if "disable_crc" in spark_settings:
            write_sidecar_files = not spark_settings.pop("disable_crc")
            etl_settings = {
                "success_markers": write_sidecar_files,
                "checksum_files": write_sidecar_files,
                **etl_settings,
            }
        csv_format = DeliveryFormat(**(raw_config.get("csv") or {}))
        return cls(
            dict(raw_config["data_paths"]),
            csv_format,
            windows,
            session=SessionSettings(**spark_settings),
            **etl_settings,
        )

    @classmethod
    def from_yaml(cls, path: str) -> "LakeConfig":
        """Load a config from a YAML file. Only this method requires PyYAML."""
        import yaml

        return cls.from_mapping(yaml.safe_load(Path(path).read_text(encoding="utf-8")))

    def table(self, spark: SparkSession, layer: str) -> PartitionedTable:
        """Return the partitioned table for a stored layer."""
        partition_layout = (
            BY_SEGMENT
            if layer == "gold_customers"
            else {name: BY_DAY[name] for name in self.partition_columns}
        )
        return PartitionedTable(
            spark,
            resolve_layer_path(self.paths, layer),
            partition_layout,
            self.success_markers,
            self.checksum_files,
        )
