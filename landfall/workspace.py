"""Storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from landfall.sources.parquet import read_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Configuring it is optional only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{generate_unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate its lineage, preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write ``rows`` to a temporary Parquet table and return that table and its row count.

    Unlike a checkpoint, the table has accurate size statistics. Iterative self-joins need these,
    because inherited size estimates are multiplied on every iteration.
    """
    spark = rows.sparkSession
    path = generate_temp_path(spark, "rows")
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.parquet(path)
    return read_parquet(spark, path, rows.schema), observation.get["rows"]
