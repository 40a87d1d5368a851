"""Rank arrival records by how anomalous their values and value combinations are.

The model is unsupervised and uses no predefined rules. It counts the values of each feature and
feature pair, and keeps the pairs with the highest mutual information as a tree (Chow and Liu,
1968). A record's anomaly score, in nats, has two sources:

- a rare value, where all values at least as rare together cover under 1% of the records;
- a pair of values that occurs far less often than expected under independence, such as a leisure
  visa class with a business purpose. Each value is valid on its own, so fixed rules miss it.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    ceil,
    col,
    datediff,
    element_at,
    floor,
    lit,
    log,
    log2,
    rint,
    signum,
    stack,
    xxhash64,
    year,
)

from landfall.domain.arrivals import with_travel_dates
from landfall.operators.joins import fits_broadcast, join_lookup
from landfall.operators.reshape import repartition_if_few_partitions
from landfall.quality.records import rule_violations
from landfall.workspace import checkpoint, materialize

# Features that are also modelled in pairs, and features that are only scored individually.
PAIRWISE_FEATURES = (
    "i94res",
    "i94port",
    "i94mode",
    "i94addr",
    "i94visa",
    "visatype",
    "age",
    "stay",
)
UNIVARIATE_FEATURES = ("gender", "birth_year_gap", "filing_lag")
FEATURES = (*PAIRWISE_FEATURES, *UNIVARIATE_FEATURES)

RARE_SHARE = 0.01
MIN_SHORTFALL = 3.0
STEPS_PER_NAT = 10

# Two features scored jointly, or the same feature twice for a univariate check.
FeaturePair = tuple[str, str]


def _with_feature_hashes(arrivals: DataFrame) -> DataFrame:
    """Add a hash column per feature, so features of different types can be counted together."""

    def signed_log_bucket(days: Column) -> Column:
        """Bucket a number of days by its bit length, preserving the sign."""
        return signum(days) * floor(log2(2 * F.abs(days) + 1))

    age = col("i94bir")
    derived_features = {
        "age": age - rint(age) % 10,
        "stay": signed_log_bucket(datediff("departure_date", "arrival_date")),
        "birth_year_gap": year("arrival_date") - col("biryear") - age,
        "filing_lag": signed_log_bucket(datediff("dtadfile", "arrival_date")),
    }
    hash_columns = {
        _hash_column_name(feature): xxhash64(
            lit(index), derived_features.get(feature, feature)
        )
        for index, feature in enumerate(FEATURES)
    }
    return with_travel_dates(arrivals).withColumns(hash_columns)


def _hash_column_name(trait: str) -> str:
    return f"{trait}_key"


def _build_contingency_counts(
    records: DataFrame, checks: Sequence[FeaturePair]
) -> DataFrame:
    """Count records by ``check`` index and pair of value hashes ``a`` and ``b``."""
    stack_rows = [
        (lit(index), *map(_hash_column_name, check))
        for index, check in enumerate(checks)
    ]
    stacked = stack(lit(len(stack_rows)), *chain(*stack_rows)).alias("check", "a", "b")
    feature_hashes = repartition_if_few_partitions(
        records.select(*map(_hash_column_name, FEATURES))
    )
    return feature_hashes.select(stacked).groupBy("check", "a", "b").count()


def _maximum_spanning_tree(weights: Mapping[FeaturePair, float]) -> list[FeaturePair]:
    """Return the feature pairs that form a maximum spanning tree, using Prim's algorithm."""
    visited, tree = {PAIRWISE_FEATURES[0]}, []
    while crossing_edges := [
        pair for pair in weights if (pair[0] in visited) != (pair[1] in visited)
    ]:
        tree.append(max(sorted(crossing_edges), key=weights.get))
        visited.update(tree[-1])
    return tree


def _fit_anomaly_model(records: DataFrame) -> tuple[list[FeaturePair], DataFrame]:
    """Return the selected checks and a lookup of positive scores (``surprise``) by ``cell``."""
    univariate_checks = [(feature, feature) for feature in FEATURES]
    checks = [*univariate_checks, *combinations(PAIRWISE_FEATURES, 2)]
    contingency_counts = checkpoint(_build_contingency_counts(records, checks))
    total = max(records.count(), 1)
    count = col("count")
    is_univariate = col("check") < len(univariate_checks)

    value_counts = contingency_counts.where(is_univariate)
    pair_counts = (
        contingency_counts.where(~is_univariate)
        .join(value_counts.select("a", count.alias("count_a")), "a")
        .join(value_counts.select("b", count.alias("count_b")), "b")
        .withColumn("lift", count / col("count_a") / col("count_b") * total)
    )
    mutual_information = (
        pair_counts.groupBy("check").agg(F.sum(count * log("lift"))).collect()
    )
    tree = _maximum_spanning_tree(
        {checks[index]: weight for index, weight in mutual_information}
    )
    pair_scores = pair_counts.where(
        col("check").isin([checks.index(pair) for pair in tree])
    ).select("a", "b", (-log(col("lift") * MIN_SHORTFALL)).alias("surprise"))

    # The window runs over a feature's distinct counts, of which there are at most sqrt(2 * total).
    cumulative_count = F.sum(F.sum(count)).over(
        Window.partitionBy("check").orderBy("count")
    )
    rarity_scores = value_counts.groupBy("check", "count").agg(
        log(RARE_SHARE * total / cumulative_count).alias("surprise")
    )
    value_scores = value_counts.join(rarity_scores, ["check", "count"]).select(
        "a", "b", "surprise"
    )
    cell_scores = value_scores.unionByName(pair_scores).where(col("surprise") > 0)
    return [*univariate_checks, *tree], cell_scores.select(
        xxhash64("a", "b").alias("cell"), "surprise"
    )


def rank_anomalies(arrivals: DataFrame) -> DataFrame:
    """Add each arrival's anomaly ``score``, 1-based ``suspect_rank`` and top check (``oddest``).

    Equal scores share a rank. ``breaks_rule`` flags records that already fail validation.
    """
    records = _with_feature_hashes(arrivals)
    checks, cell_scores = _fit_anomaly_model(records)
    cell_scores, cell_count = materialize(cell_scores)
    can_broadcast = fits_broadcast(cell_scores, cell_count)

    check_names = [" with ".join(dict.fromkeys(check)) for check in checks]
    for name, check in zip(check_names, checks):
        records = records.withColumn("cell", xxhash64(*map(_hash_column_name, check)))
        records = join_lookup(
            records,
            cell_scores.toDF("cell", f"odd {name}"),
            ["cell"],
            small=can_broadcast,
        )
    score = aggregate(array_compact("found"), lit(0.0), lambda acc, x: acc + x)
    top_check_position = array_position("found", array_max("found")).cast("int")
    scored = records.withColumn(
        "found", array(*[f"odd {name}" for name in check_names])
    ).select(
        *arrivals.columns,
        ceil(score * STEPS_PER_NAT).cast("int").alias("steps"),
        element_at(lit(check_names), top_check_position).alias("oddest"),
        (rule_violations() != "").alias("breaks_rule"),
    )
    scored, _ = materialize(scored)

    # Each check contributes at most ln(rows) nats, so there are at most a few thousand distinct
    # scores. Ranking from a histogram of those scores avoids a global sort.
    score_histogram = dict(scored.groupBy("steps").count().collect())
    counts_by_score_desc = [
        score_histogram.get(step, 0)
        for step in range(max(score_histogram, default=0), 0, -1)
    ]
    ranks = list(accumulate(counts_by_score_desc, initial=1))[::-1]
    return scored.select(
        lit(ranks).cast("array<bigint>")[col("steps")].alias("suspect_rank"),
        (col("steps") / STEPS_PER_NAT).alias("score"),
        "oddest",
        "breaks_rule",
        *arrivals.columns,
    )
