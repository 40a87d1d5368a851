"""Entity resolution: identify admission numbers that belong to the same traveller."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from landfall.domain.arrivals import admission_number
from landfall.operators.components import connected_components
from landfall.operators.joins import fits_broadcast, join_lookup
from landfall.workspace import materialize


def traveller_groups(arrivals: DataFrame) -> DataFrame:
    """Return each admission number with its traveller ID (the group's minimum) and group size.

    Two numbers are linked if the same record was filed under both, and links are transitive. Each
    of a record's numbers gets an edge to the record's minimum rather than to every other number,
    and only records with multiple numbers are included in the graph.
    """
    admissions = arrivals.where(admission_number().isNotNull()).select(
        "cicid", col("admnum").cast("bigint")
    )
    filings = admissions.where(col("cicid").isNotNull())
    refiled, refiled_count = materialize(
        filings.groupBy("cicid")
        .agg(F.min("admnum").alias("least"), F.max("admnum").alias("greatest"))
        .where(col("least") < col("greatest"))
        .drop("greatest")
    )
    edges = join_lookup(
        filings,
        refiled,
        ["cicid"],
        "inner",
        small=fits_broadcast(refiled, refiled_count),
    )
    components = connected_components(edges.drop("cicid")).withColumnRenamed(
        "node", "admnum"
    )
    return (
        admissions.select("admnum")
        .distinct()
        .join(components, "admnum", "left")
        .select(
            "admnum",
            coalesce("component", "admnum").alias("traveller_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
