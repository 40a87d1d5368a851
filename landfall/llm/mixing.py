"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within a source, documents get consecutive intervals whose lengths are their expected copy counts.
All intervals shift by one random offset, and a document is emitted once per integer in its interval.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from landfall.functions.text import column
from landfall.llm.tables import attach, id_nulls_last, store
from landfall.llm.texts import sanitize_text, word_count
from landfall.operators.joins import join_lookup
from landfall.operators.ordering import OrderedGroups, with_global_row_number

# Either a mapping from source to weight (unlisted sources get 0), or a sequence of weights
# assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# Sum expected copy counts as fixed-scale decimals so that totals don't depend on partitioning.
DECIMAL_SCALE = 12
DECIMAL_TYPE = f"decimal(18, {DECIMAL_SCALE})"


def source_targets(
    sources: DataFrame, weights: Weights, fraction: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add a ``target`` column to a DataFrame of ``source`` and ``source_size``.

    Allocates ``fraction`` of the total size by weight. Each target is capped at ``max_repeats``
    times its source's size, and the excess is redistributed by weight to sources below their cap.
    """
    weighted, _ = store(_with_weights(sources, weights))
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        n_capped, remaining, uncapped_weight = weighted.agg(
            count_if(is_capped),
            F.sum("source_size") * fraction
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = least(weight * scale, cap)
            return weighted.select(*sources.columns, target.alias("target"))
        scale = max(scale, remaining / uncapped_weight)
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` and ``copies`` to each row.

    Documents are sorted by size, so a source's sampled word count differs from its target by less
    than its longest document. Ties are broken deterministically by a hash of the seed and the row.
    Running totals are computed in slices so that no source is processed by a single task.

    Null is a valid source, and ids may be null. Null and empty texts have size 0 and zero copies.
    Texts are never truncated. Duplicate rows (same id, source and text) are each counted and are
    sampled together. Empty input returns no rows. Other columns are preserved, including nulls,
    unless an added column has the same name.
    """
    source_key = column(source).cast("string")
    keys = {
        "doc": id_nulls_last(doc_id),
        "content": xxhash64(source_key.isNull(), source_key, sanitize_text(text)),
    }
    doc_sizes = docs.select(*keys.values(), source_key, word_count(sanitize_text(text)))
    distinct_docs, _ = store(
        doc_sizes.toDF(*keys, "source", "size").groupBy(*keys, "source", "size").count()
    )
    size = col("size")
    sources = distinct_docs.groupBy("source").agg(
        F.sum(size * col("count")).alias("source_size")
    )
    targets = source_targets(sources, weights, fraction, max_repeats)

    expected_copies = (
        when(size > 0, col("target") / col("source_size"))
        .otherwise(0.0)
        .cast(DECIMAL_TYPE)
    )
    candidates = join_lookup(
        distinct_docs, targets, ["source"], null_safe=True
    ).withColumns({"expected": expected_copies, "lot": xxhash64(lit(seed), *keys)})
    groups = OrderedGroups.in_slices(candidates, ["source"], ["size", "lot", *keys])
    running_totals = groups.with_running_total("reached", col("expected")).rows
    interval_end = col("reached") + _random_offset(seed)
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("int")
    plan = running_totals.select(
        *keys, "size", "source_size", "target", copies.alias("copies")
    )
    return attach(docs, keys, plan)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Emit each row as many times as ``plan_mix`` samples it, with all columns unchanged."""
    packed = docs.select(struct("*"), *map(column, (doc_id, text, source)))
    packed = packed.toDF("row", "doc_id", "text", "source")
    plan = plan_mix(packed, weights, fraction, max_repeats, seed)
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0)).cast("double"))
    numbered = with_global_row_number(sources.orderBy(asc_nulls_last("source")))
    weight_index = ((col("position") - 1) % len(values)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(value) for value in values])[weight_index]
    )


def _random_offset(seed: int) -> Column:
    """Return a seeded pseudorandom offset in [0, 1) for each source."""
    digits = pmod(xxhash64(lit(seed), "source"), lit(10**DECIMAL_SCALE))
    return (digits / 10**DECIMAL_SCALE).cast(DECIMAL_TYPE)
