"""Referential integrity checks and repairs for arrival codes and their lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
)

from landfall.functions.casts import cast_string
from landfall.functions.text import match_form, true_condition_names
from landfall.operators.joins import fits_broadcast, join_lookup
from landfall.operators.reshape import union_all
from landfall.plans.warehouse import COUNTRY, PORT, STATE
from landfall.workspace import checkpoint

CODE_JOIN_KEYS = ["dimension", "code"]

# Maps each dimension to its fact table columns: (foreign key to the code dimension, source column).
FACT_KEYS = {
    COUNTRY.name: ("country_key", "country_of_origin"),
    PORT.name: ("port_key", "port_name"),
    STATE.name: ("state_key", "destination_state"),
}


def listed_codes(
    countries: DataFrame, ports: DataFrame, states: DataFrame
) -> DataFrame:
    """Union the three lookup tables into ``code`` (string), ``name`` and ``dimension`` columns."""
    return union_all(
        table.transform(df)
        .toDF("code", "name")
        .withColumn("dimension", lit(table.name))
        for table, df in ((COUNTRY, countries), (PORT, ports), (STATE, states))
    )


def _count_code_usage(arrivals: DataFrame) -> DataFrame:
    """Count ``fact_rows`` per dimension and code, including null codes, in a single scan."""
    codes_df = arrivals.select(
        cast_string(col("i94res")).alias(COUNTRY.name),
        col("i94port").alias(PORT.name),
        col("i94addr").alias(STATE.name),
    )
    unpivoted_df = codes_df.unpivot([], codes_df.columns, *CODE_JOIN_KEYS)
    return unpivoted_df.groupBy(*CODE_JOIN_KEYS).agg(count("*").alias("fact_rows"))


def find_invalid_codes(arrivals: DataFrame, lookup_codes: DataFrame) -> DataFrame:
    """Return lookup codes that are null, duplicated or missing a name, with fact row counts."""
    invalid_df = (
        lookup_codes.groupBy(*CODE_JOIN_KEYS)
        .agg(
            count("*").alias("lookup_rows"),
            count_distinct("name").alias("distinct_names"),
        )
        .where(
            col("code").isNull()
            | (col("lookup_rows") > 1)
            | (col("distinct_names") == 0)
        )
    )
    return invalid_df.join(_count_code_usage(arrivals), CODE_JOIN_KEYS, "left").fillna(
        {"fact_rows": 0}
    )


def _build_repair_lookup(lookup_codes: DataFrame) -> DataFrame:
    """Pick the minimum code as ``suggested_code`` per dimension and normalized code (``loose``)."""
    normalized_code = match_form(col("code")).alias("loose")
    return lookup_codes.groupBy("dimension", normalized_code).agg(
        F.min("code").alias("suggested_code")
    )


def find_orphan_codes(arrivals: DataFrame, lookup_codes: DataFrame) -> DataFrame:
    """Return arrival codes missing from the lookups, with their share of rows and a suggested fix.

    ``suggested_code`` is a lookup code that differs only in case or surrounding spaces.
    """
    share = col("fact_rows") / arrivals.agg(count("*")).scalar()
    return (
        _count_code_usage(arrivals)
        .join(lookup_codes.select(*CODE_JOIN_KEYS).distinct(), CODE_JOIN_KEYS, "anti")
        .withColumn("loose", match_form(col("code")))
        .join(_build_repair_lookup(lookup_codes), ["dimension", "loose"], "left")
        .select(*CODE_JOIN_KEYS, "fact_rows", share.alias("share"), "suggested_code")
    )


def with_repaired_codes(arrivals: DataFrame, lookup_codes: DataFrame) -> DataFrame:
    """Apply the port and state code repairs suggested by ``find_orphan_codes``.

    Codes that are already in the lookup or have no suggestion are unchanged. ``repaired`` lists the
    columns that were modified, or is '' if there were none.
    """
    orphans_df = find_orphan_codes(arrivals, lookup_codes).select(
        *CODE_JOIN_KEYS, "suggested_code"
    )
    repairs_df = checkpoint(orphans_df.where(col("suggested_code").isNotNull()))
    can_broadcast = fits_broadcast(repairs_df)
    dimension_by_column = {"i94port": PORT.name, "i94addr": STATE.name}
    joined_df = arrivals
    for name, dimension in dimension_by_column.items():
        lookup_df = repairs_df.where(col("dimension") == dimension).drop("dimension")
        joined_df = join_lookup(
            joined_df, lookup_df.toDF(name, f"new_{name}"), [name], small=can_broadcast
        )
    repaired_columns = true_condition_names(
        {name: col(f"new_{name}").isNotNull() for name in dimension_by_column}
    )
    repaired_df = joined_df.withColumns(
        {name: coalesce(f"new_{name}", name) for name in dimension_by_column}
    )
    return repaired_df.select(*arrivals.columns, repaired_columns.alias("repaired"))


def _code_key(dimension: Column, code: Column) -> Column:
    """Build a non-null join key such as 'd_port:NYC', or just 'd_port' for the unknown member."""
    return concat_ws(":", dimension, code)


def build_code_dimension(arrivals: DataFrame, lookup_codes: DataFrame) -> DataFrame:
    """Return one row per lookup or arrival code, with ``name``, ``is_inferred`` and ``code_key``.

    Lookup codes are deduplicated by taking the minimum name. Orphan codes become inferred members
    and take the name of the code suggested by ``find_orphan_codes``, if any. Each dimension also
    gets an 'Unknown' member for the null code.
    """
    deduped_df = (
        lookup_codes.where(col("code").isNotNull())
        .groupBy(*CODE_JOIN_KEYS)
        .agg(F.min("name").alias("name"))
    )
    suggestions_df = deduped_df.withColumnRenamed("code", "suggested_code")
    orphans_df = (
        find_orphan_codes(arrivals, lookup_codes)
        .where(col("code").isNotNull())
        .join(suggestions_df, ["dimension", "suggested_code"], "left")
        .select(*CODE_JOIN_KEYS, "name")
    )
    unknown_df = arrivals.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(FACT_KEYS))).alias("dimension"), lit("Unknown").alias("name")
    )
    inferred_df = union_all([orphans_df, unknown_df]).withColumn(
        "is_inferred", lit(True)
    )
    codes_df = deduped_df.withColumn("is_inferred", lit(False)).unionByName(inferred_df)
    return codes_df.withColumn("code_key", _code_key(col("dimension"), col("code")))


def with_code_keys(fact: DataFrame) -> DataFrame:
    """Add three foreign keys, each matching exactly one row from ``build_code_dimension``."""
    foreign_keys = {
        key_column: _code_key(lit(dimension), cast_string(col(source_column)))
        for dimension, (key_column, source_column) in FACT_KEYS.items()
    }
    return fact.withColumns(foreign_keys)
