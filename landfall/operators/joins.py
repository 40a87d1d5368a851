"""Equi-joins with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from landfall.concurrency import run_concurrently
from landfall.functions.text import column
from landfall.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.landfall.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
ROW_OVERHEAD_BYTES = 32
FIELD_BYTES = 16

# The most frequent keys in a sample are salted across all tasks. Any other key accounts for under
# 0.1% of the rows. Both values affect only partitioning, never the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1000
SALT_COLUMN = "_salt"


def get_broadcast_limit(rows: DataFrame) -> int:
    """Return the session's broadcast size limit in bytes."""
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def fits_broadcast(rows: DataFrame, row_count: int | None = None) -> bool:
    """Return whether the estimated uncompressed size of ``rows`` is within the broadcast limit.

    This triggers a Spark job, so checkpoint expensive inputs first. The job is skipped if all
    columns are fixed-width and ``row_count``, which may be an upper bound, is given.
    """
    row_bytes = ROW_OVERHEAD_BYTES + FIELD_BYTES * len(rows.columns)
    size_exprs = []
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(octet_length(column(field.name)).cast("bigint"))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(
                octet_length(column(field.name).cast("string")).cast("bigint") * 8
            )
    if size_exprs or row_count is None:
        row_count, *col_bytes = rows.agg(count("*"), *map(F.sum, size_exprs)).first()
        return row_count * row_bytes + sum(
            filter(None, col_bytes)
        ) <= get_broadcast_limit(rows)
    return row_count * row_bytes <= get_broadcast_limit(rows)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    return _join_on(left, right, on, how, null_safe=True)


def _join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on same-named keys, returning the left columns in order, then the right non-key ones."""
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = [
        (
            column(key).eqNullSafe(column(alias))
            if null_safe
            else column(key) == column(alias)
        )
        for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    small: bool | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    ``how`` is inner, left, semi or anti. A lookup within the broadcast limit is broadcast to avoid
    shuffling ``rows``. A larger one uses a shuffle join, with the hot keys of ``rows`` salted. When
    joining in a loop, pass an earlier ``fits_broadcast`` result as ``small`` to skip the size check.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup join cannot be {how!r}")
    if rows.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(
            f"The key columns {list(on)} must have the same types on both sides"
        )
    if small is None:
        small = fits_broadcast(lookup)
    if small:
        return _join_on(rows, broadcast(lookup), on, how, null_safe)
    salted_rows, salted_lookup = _salt_hot_keys(rows, lookup, on)
    return _join_on(
        salted_rows, salted_lookup, [*on, SALT_COLUMN], how, null_safe
    ).drop(SALT_COLUMN)


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``rows`` and replicate their lookup rows for every salt value.

    The salt is derived from the input partition ID. This distributes even exact duplicates and,
    unlike a random salt, is stable across task retries.
    """
    key_hash = xxhash64(*on)
    key_counts = (
        rows.select(key_hash.alias("key"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        key_counts.where(col("count") > 1).orderBy(desc("count")).take(MAX_HOT_KEYS)
    )
    is_hot = key_hash.isin([row.key for row in hot_keys])
    num_salts = get_shuffle_partitions(rows.sparkSession)
    return (
        rows.withColumn(
            SALT_COLUMN, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
        ),
        lookup.withColumn(
            SALT_COLUMN,
            explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))),
        ),
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its join keys and the attributes it adds to the fact table.

    ``attributes`` maps each output column name to a column of the dimension.
    """

    rows: DataFrame
    key: str
    fact_key: Column
    attributes: Mapping[str, str]


def star_join(fact: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Join each dimension's attributes to the fact table without dropping or duplicating rows.

    Null or unmatched keys get null attributes. If a dimension has duplicate keys, the minimum
    non-null value of each attribute is used.
    """

    def prepare_lookup(dimension: Dimension) -> tuple[DataFrame, bool]:
        min_exprs = [
            F.min(source).alias(name) for name, source in dimension.attributes.items()
        ]
        lookup = dimension.rows.groupBy(col(dimension.key).alias("_key")).agg(
            *min_exprs
        )
        # The ungrouped size is an upper bound, and measuring it avoids a shuffle by key.
        ungrouped = dimension.rows.select(
            *{dimension.key, *dimension.attributes.values()}
        )
        return lookup, fits_broadcast(ungrouped)

    lookups = run_concurrently(fact.sparkSession, prepare_lookup, dimensions)
    for dimension, (lookup, can_broadcast) in zip(dimensions, lookups):
        keyed_fact = fact.withColumn("_key", dimension.fact_key)
        fact = join_lookup(keyed_fact, lookup, ["_key"], small=can_broadcast).drop(
            "_key"
        )
    return fact
