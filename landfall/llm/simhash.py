"""Near-duplicate detection on SimHash fingerprints (Charikar, STOC 2002).

Two fingerprints within the Hamming radius share a bit-flipped variant halfway between them. Each
distinct fingerprint is therefore exploded into its Hamming ball of half the radius, and
fingerprints that share a variant become candidate pairs.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from landfall.functions.text import column
from landfall.llm.tables import attach, id_nulls_last, store
from landfall.llm.texts import map_text_batches, sanitize_text, to_utf8_bytes
from landfall.operators.components import connected_components
from landfall.operators.joins import join_lookup
from landfall.operators.reshape import repartition_for_fanout

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a non-null text column as a bigint.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. ASCII letters are
    lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is
    treated as a single shingle. A text with no words has fingerprint zero.
    """
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def near_duplicate_edges(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all fingerprints within the Hamming radius.

    Fingerprints that share a variant are each paired with the one nearest to that variant, so a
    large bucket produces a star rather than all pairs. Fingerprints are deduplicated first, which
    caps each bucket at the size of the Hamming ball: 65 for a radius of 1 or 2, 2,081 for 3 or 4.
    """
    flip_mask = col("flips")
    # Repartition on a hash: using the fingerprint itself would reuse the few ``distinct`` partitions.
    variants = (
        repartition_for_fanout(
            fingerprints.toDF("fingerprint").distinct(), xxhash64("fingerprint")
        )
        .select(
            "fingerprint",
            explode(lit(_hamming_ball_masks((radius + 1) // 2))).alias("flips"),
        )
        .select(col("fingerprint").bitwiseXOR(flip_mask).alias("variant"), flip_mask)
    )
    variant_window = Window.partitionBy("variant").orderBy(
        bit_count(flip_mask), flip_mask
    )
    centre_mask = first(flip_mask).over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    endpoints = [col("variant").bitwiseXOR(col(name)) for name in ("flips", "centre")]
    return (
        variants.withColumn("centre", centre_mask)
        .where(flip_mask != col("centre"))
        .select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .distinct()
        .where(bit_count(col("a").bitwiseXOR(col("b"))) <= radius)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the minimum id in the row's connected component. Null and empty texts have
    fingerprint zero, which is matched like any other. Texts are never truncated. Duplicate rows
    each get a result, empty input gives empty output, and other columns are ignored. Null ids stay
    null, and ``component_id`` is null if every id in the component is null.
    """
    fingerprint = simhash(sanitize_text(text), shingle_words).alias("fingerprint")
    fingerprints, _ = store(docs.select(column(doc_id).alias("doc_id"), fingerprint))
    grouped = _with_component_min(fingerprints, col("doc_id"), radius)
    return grouped.withColumnRenamed("least", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with its columns unchanged.

    The row with the minimum id is kept, with nulls ordered last. Ties, including duplicate rows,
    are broken deterministically.
    """
    keys = {"doc": id_nulls_last(doc_id), "content": xxhash64(sanitize_text(text))}
    fingerprint = simhash(sanitize_text(text), shingle_words)
    fingerprints, _ = store(
        docs.select(*keys.values(), fingerprint).toDF(*keys, "fingerprint")
    )
    grouped = _with_component_min(fingerprints, struct(*keys), radius)
    canonical_keys, _ = store(
        grouped.where(struct(*keys) == col("least")).groupBy(*keys).count()
    )

    def filter_docs(selected_keys: DataFrame) -> DataFrame:
        return attach(docs, keys, selected_keys.select(*keys), "semi")

    unique_keys = canonical_keys.where("count = 1")
    duplicate_keys = canonical_keys.where("count > 1")
    if duplicate_keys.isEmpty():
        return filter_docs(unique_keys)
    packed = (
        filter_docs(duplicate_keys)
        .select(*keys.values(), struct("*"))
        .toDF(*keys, "row")
    )
    deduplicated = packed.groupBy(*keys).agg(min_by("row", to_json("row")).alias("row"))
    return filter_docs(unique_keys).union(deduplicated.select("row.*"))


def _with_component_min(
    fingerprints: DataFrame, sort_key: Column, radius: int
) -> DataFrame:
    """Add a ``least`` column with the minimum ``sort_key`` in each row's connected component."""
    components = connected_components(
        near_duplicate_edges(fingerprints.select("fingerprint"), radius)
    )
    components = components.select(col("node").alias("fingerprint"), "component")
    fingerprint_mins, _ = store(
        fingerprints.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("own"))
        .join(components, "fingerprint", "left")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    component_mins = fingerprint_mins.groupBy("component").agg(
        F.min("own").alias("least")
    )
    labels = join_lookup(
        fingerprint_mins, component_mins, ["component"], small=False
    ).select("fingerprint", "least")
    return join_lookup(fingerprints, labels, ["fingerprint"], small=False)


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all XOR masks with at most ``radius`` bits set, as signed integers."""
    bit_combinations = (
        bits for count in range(radius + 1) for bits in combinations(range(BITS), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(to_utf8_bytes(texts)):
        words = text.lower().split()
        shingles = zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))]
        )
        digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
            -1, BITS
        )
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))
