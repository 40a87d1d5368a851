"""Cosine similarity between sparse vectors, using block matrix multiplication."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from landfall.workspace import checkpoint

# Each task multiplies two blocks of about this size, regardless of the item and feature counts.
ITEMS_PER_BLOCK = 256
FEATURES_PER_BLOCK = 4096


def cosine_similarities(
    entries: DataFrame,
    items_per_block: int = ITEMS_PER_BLOCK,
    features_per_block: int = FEATURES_PER_BLOCK,
) -> DataFrame:
    """Compute the cosine similarity of every pair of items that share a feature.

    ``entries`` has three non-null columns: item name, feature and a positive weight, with one row
    per item and feature. Returns ``item_a``, ``item_b``, ``shared_features`` and ``similarity``,
    where ``item_a < item_b``.

    A self-join on feature would produce a row per item pair and shared feature. Instead, tasks
    multiply matrix blocks and emit each pair once, already summed over the block's features.
    The output can still be quadratic, so the number of items should be bounded.
    """

    def multiply_blocks(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        row_idx, items = pd.factorize(block["item"])
        col_idx, features = pd.factorize(block["feature"])
        matrix = np.zeros((len(items), len(features)))
        matrix[row_idx, col_idx] = block["weight"]
        left, right = (
            np.unique(row_idx[block["band"] == block_id]) for block_id in key[:2]
        )
        overlap = np.sign(matrix[left]) @ np.sign(matrix[right]).T
        i, j = np.nonzero(np.triu(overlap, 1) if key[0] == key[1] else overlap)
        product = (matrix[left] @ matrix[right].T)[i, j]
        pairs = {"a": items[left[i]], "b": items[right[j]]}
        return pd.DataFrame(
            {**pairs, "shared": overlap[i, j].astype("int64"), "product": product}
        )

    normalised = checkpoint(_l2_normalise(entries.toDF("item", "feature", "weight")))
    num_items, num_features = normalised.agg(
        *map(approx_count_distinct, ["item", "feature"])
    ).first()
    num_item_blocks = max(math.ceil(num_items / items_per_block), 1)
    num_feature_blocks = max(math.ceil(num_features / features_per_block), 1)
    return (
        normalised.withColumn("band", pmod(xxhash64("item"), num_item_blocks))
        .withColumn("stripe", pmod(xxhash64("feature"), num_feature_blocks))
        .withColumn("other", explode(sequence(lit(0), lit(num_item_blocks - 1))))
        .withColumns({"low": least("band", "other"), "high": greatest("band", "other")})
        .groupBy("low", "high", "stripe")
        .applyInPandas(
            multiply_blocks, "a string, b string, shared bigint, product double"
        )
        .groupBy(least("a", "b").alias("item_a"), greatest("a", "b").alias("item_b"))
        .agg(
            F.sum("shared").alias("shared_features"),
            least(F.sum("product"), lit(1.0)).alias("similarity"),
        )
    )


def _l2_normalise(entries: DataFrame) -> DataFrame:
    """Scale each item's weights to unit L2 norm."""
    norms = entries.groupBy("item").agg(sqrt(F.sum(F.pow("weight", 2))).alias("norm"))
    scaled_weight = (col("weight") / col("norm")).alias("weight")
    return entries.join(norms, "item").select("item", "feature", scaled_weight)
