"""SparkSession setup for the CLI, and configuration helpers. The jobs themselves run in any session."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = threading.Lock()


@dataclass(frozen=True)
class SessionSettings:
    """SparkSession startup settings. Without a `master`, `spark-submit` decides where the application runs."""

    app_name: str = "orderlake"
    master: str | None = None
    log_level: str = "WARN"
    conf: Mapping[str, str] = field(default_factory=dict)


def start_session(settings: SessionSettings = SessionSettings()) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings.conf`. The caller must stop it."""
    builder = SparkSession.builder.appName(settings.app_name).config(
        map={**RECOMMENDED_CONF, **settings.conf}
    )
    if settings.master:
        builder = builder.master(settings.master)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(settings.log_level)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(
    spark: SparkSession, row_count: int, min_rows_per_partition: int
) -> int:
    """Return the shuffle partition count, reduced for small inputs. For stages that AQE does not coalesce."""
    return max(
        1, min(get_shuffle_partitions(spark), row_count // min_rows_per_partition)
    )


@contextmanager
def conf_defaults(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings in `conf` that are not already set on the session.

    Contexts may overlap, as the micro-batches of two streams do, so each setting is reference-counted and stays
    in effect until the last context using it exits.
    """
    with _conf_lock:
        acquired_keys = [
            key
            for key in conf
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            if not _conf_ref_counts[spark, key]:
                spark.conf.set(key, conf[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            for key in acquired_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
