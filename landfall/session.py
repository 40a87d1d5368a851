"""SparkSession setup for the jobs. Every job also works with an externally created session."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK_SETTING = "spark.landfall.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Per (session, config key): the original value, followed by the active overrides in order.
_CONF_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_CONF_LOCK = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving the master to ``spark-submit`` unless one is given."""
    builder = SparkSession.builder.appName("landfall").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales partition counts with the row count of ``df``.

    Use it for steps that sort or hash every row. By default, Spark gives a scan one task per core
    until each reads 128 MB, which can be gigabytes once decoded, and uses a fixed number of shuffle
    partitions. Calling this triggers a count.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(
        df.count()
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    conf = {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return session_settings(spark, conf)


@contextmanager
def session_settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring each key once no thread overrides it."""
    with ExitStack() as stack:
        for key, value in conf.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    override_id = object()
    with _CONF_LOCK:
        overrides = _CONF_OVERRIDES.setdefault(
            (spark, key), {None: spark.conf.get(key, None)}
        )
        overrides[override_id] = value
    try:
        spark.conf.set(key, value)
        yield
    finally:
        with _CONF_LOCK:
            del overrides[override_id]
            *earlier, latest = overrides.values()
            if not earlier:
                del _CONF_OVERRIDES[spark, key]
            if latest is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest)
