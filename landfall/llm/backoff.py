"""Stupid Backoff language model scoring (Brants et al., EMNLP 2007), implemented with joins.

For each order, the documents' n-grams are hash-partitioned and aggregated into a count table, then
exploded and joined to that table. The counts are mapped back to their documents, where the log
scores are summed.

Documents are processed in blocks of bounded size. Each block pre-aggregates its n-gram counts, so
even the most frequent n-gram has only one row per block. A block's n-grams for each hash range are
shuffled as a single row of arrays, which cuts the shuffle size by more than half.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    shiftright,
    struct,
    try_divide,
)

from landfall.functions.text import column
from landfall.llm.arrays import (
    row_to_arrays,
    to_list_array,
    lengths_to_offsets,
    to_single_row,
    parent_indices,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from landfall.llm.tables import store
from landfall.llm.texts import iter_batch_slices, split_words, sanitize_text
from landfall.operators.reshape import union_all
from landfall.session import session_settings, get_shuffle_partitions

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 8 << 20

# Target number of n-grams to count and join per task. Multiple hash ranges per task reduce skew.
GRAMS_PER_TASK = 500_000
RANGES_PER_TASK = 4

# Lets a join on range and n-gram reuse the existing partitioning by range, avoiding another shuffle.
SUBSET_KEY_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# With any lower limit, Spark recomputes the Arrow batch size for every row it adds. This is safe
# because the joined rows are narrow and a batch of blocks is at most one file split.
UNLIMITED_BATCH_BYTES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}


def backoff_scores(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
    ngrams_per_task: int = GRAMS_PER_TASK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``order_counts`` and ``perplexity`` per row.

    N-gram counts come from ``reference``, without pruning. If it is omitted, scoring is leave-one-out
    over ``docs``: a document's own n-grams are excluded from its counts. A word's score is the
    relative frequency of the longest known n-gram ending at that word, multiplied by ``backoff`` for
    each longer one in the document. An out-of-vocabulary word backs off once more, to
    ``1 / (corpus word count + 1)``. ``order_counts`` holds the number of words scored at each order,
    with out-of-vocabulary words at index 0. N-grams are identified by 64-bit hashes and never cross
    document boundaries.

    Null and empty texts score 0, with a null perplexity. Long texts are never truncated. Duplicate
    rows are treated as separate documents, and IDs may be null or non-unique. Empty input produces
    empty output, and other columns are ignored.
    """
    blocks, num_words = _tokenize_into_blocks(
        docs.select(column(id_col), sanitize_text(text_col)), block_bytes
    )
    leave_one_out, ref_blocks, num_ref_words = reference is None, None, num_words
    if not leave_one_out:
        ref_blocks, num_ref_words = _tokenize_into_blocks(
            reference.select(lit(0), sanitize_text(text_col)), block_bytes
        )
    num_unigrams = max(
        _sum_column(df, "n_distinct") for df in (blocks, ref_blocks) if df is not None
    )
    estimated_sizes = {
        n: max(num_words, num_ref_words) if n > 1 else num_unigrams
        for n in range(1, order + 1)
    }
    min_tasks = get_shuffle_partitions(docs.sparkSession)
    num_tasks = {
        n: max(size // ngrams_per_task, min_tasks)
        for n, size in estimated_sizes.items()
    }
    with session_settings(
        docs.sparkSession, SUBSET_KEY_JOIN_CONF | UNLIMITED_BATCH_BYTES_CONF
    ):
        matches = [
            store(_look_up_ngram_counts(blocks, ref_blocks, n, num_tasks[n]))[0]
            for n in num_tasks
        ]

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        hashes, lengths = _unpack_block(block, 0)
        counts_by_order = [
            _counts_per_word(hashes, lengths, counts, n, num_tasks[n], leave_one_out)
            for n in num_tasks
        ]
        corpus_sizes = num_ref_words - lengths * leave_one_out
        scores = _sum_log_scores(counts_by_order, lengths, corpus_sizes, backoff)
        return pa.table(
            {"doc_id": block["doc_ids"][0].values, "n_words": lengths, **scores}
        )

    schema = (
        "doc_id bigint, n_words bigint, log10_score double, order_counts array<bigint>"
    )
    by_block = blocks.groupBy("block").cogroup(union_all(matches).groupBy("block"))
    perplexity = F.pow(10, -try_divide("log10_score", "n_words"))
    return by_block.applyInArrow(score_block, schema).withColumn(
        "perplexity", perplexity
    )


def _tokenize_into_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Tokenize ``(id, text)`` rows once, returning the stored blocks and the total word count."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], block_bytes):
                words = split_words(batch["text"][row_slice])
                # Byte-shuffle the IDs: their high bytes compress very well when stored contiguously.
                byte_planes = (
                    words.ids.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
                )
                yield pa.record_batch(
                    to_single_row(
                        doc_ids=batch["doc_id"][row_slice].cast(pa.int64()),
                        lengths=words.lengths,
                    )
                    | {
                        "n_words": [len(words.ids)],
                        "n_distinct": [len(words.vocabulary)],
                        "vocabulary": [
                            words.vocabulary_hashes().astype("<u8").tobytes()
                        ],
                        "word_ids": [pa.compress(byte_planes, "zstd", asbytes=True)],
                    }
                )

    schema = (
        "doc_ids array<bigint>, lengths array<bigint>, n_words bigint, n_distinct bigint, "
        "vocabulary binary, word_ids binary"
    )
    packed = docs.toDF("doc_id", "text").mapInArrow(pack_blocks, schema)
    blocks, _ = store(packed.withColumn("block", monotonically_increasing_id()))
    return blocks, _sum_column(blocks, "n_words")


def _sum_column(blocks: DataFrame, column_name: str) -> int:
    return blocks.agg(F.sum(column_name)).first()[0] or 0


def _look_up_ngram_counts(
    blocks: DataFrame, ref_blocks: DataFrame | None, n: int, num_tasks: int
) -> DataFrame:
    """Join each block's n-grams to the count table and return their counts from other blocks."""
    ngrams = _ngrams_by_range(blocks, n, num_tasks)
    if ref_blocks is None:
        count_table = _build_count_table(ngrams, min_blocks=2)
        external_count = col("total") - col("count")
    else:
        count_table = _build_count_table(
            _ngrams_by_range(ref_blocks, n, num_tasks), min_blocks=1
        )
        external_count = col("total")
    # A non-outer explode would push a filter below the shuffle, so the count table couldn't reuse it.
    return (
        ngrams.select(
            "block", "range", "count", posexplode_outer("gram").alias("slot", "gram")
        )
        .withColumn("count", col("count")[col("slot")])
        .join(count_table.hint("shuffle_hash"), ["range", "gram"])
        .select("block", "range", "slot", external_count)
        .mapInArrow(
            _pack_rows, "block bigint, range int, gaps array<int>, counts array<bigint>"
        )
        .withColumn("n", lit(n))
    )


def _build_count_table(ngrams: DataFrame, min_blocks: int) -> DataFrame:
    """Return the ``total`` of each n-gram in at least ``min_blocks`` blocks, preserving partitioning.

    Most n-grams occur in only one block. Each range is aggregated in array form so that those can
    be filtered out without ever becoming hash table rows.
    """

    @arrow_udf("array<bigint>")
    def aggregate_range(rows: pa.Array) -> np.ndarray:
        hashes, counts = (
            rows.field(name).flatten().to_numpy() for name in ("gram", "count")
        )
        hashes, sort_indices = _sorted_hashes(hashes.view(np.uint64))
        offsets = run_offsets(hashes)
        frequent_runs = np.flatnonzero(np.diff(offsets) >= min_blocks)
        prefix_sums = lengths_to_offsets(counts[sort_indices])
        starts = offsets[frequent_runs]
        stops = offsets[frequent_runs + 1]
        return np.concatenate(
            [hashes[starts].view(np.int64), prefix_sums[stops] - prefix_sums[starts]]
        )

    hashes_and_totals = col("summed")
    num_ngrams = shiftright(F.size("summed"), 1)
    return (
        ngrams.groupBy("range")
        .agg(aggregate_range(struct(*ngrams.columns)).alias("summed"))
        .select(
            "*",
            posexplode(F.slice(hashes_and_totals, 1, num_ngrams)).alias(
                "place", "gram"
            ),
        )
        .select(
            "range", "gram", hashes_and_totals[num_ngrams + col("place")].alias("total")
        )
    )


def _ngrams_by_range(blocks: DataFrame, n: int, num_tasks: int) -> DataFrame:
    """Return distinct n-grams and their counts, one row per block and hash range, partitioned by range."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"]):
                _, ngrams = _hash_ngrams(*_unpack_block(batch, row_index), n)
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                hash_ranges = _hash_range_ids(unique_ngrams, num_tasks)
                offsets = run_offsets(hash_ranges)
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block_id, len(offsets) - 1),
                        "range": hash_ranges[offsets[:-1]],
                        "gram": to_list_array(offsets, unique_ngrams.view(np.int64)),
                        "count": to_list_array(offsets, counts.astype(np.int32)),
                    }
                )

    schema = "block bigint, range int, gram array<bigint>, count array<int>"
    return blocks.mapInArrow(count_ngrams, schema).repartition(num_tasks, "range")


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows with the same block and range into arrays, delta-encoding the slots."""
    for batch in batches:
        block_ids, hash_ranges, slots, counts = (
            values.to_numpy() for values in batch.columns
        )
        offsets = run_offsets(block_ids, hash_ranges)
        run_starts = offsets[:-1]
        gaps = slots - np.roll(slots, 1)
        gaps[run_starts] = slots[run_starts]
        keys = block_ids[run_starts], hash_ranges[run_starts]
        arrays = to_list_array(offsets, gaps), to_list_array(offsets, counts)
        yield pa.record_batch([*keys, *arrays], ["block", "range", "gaps", "counts"])


def _unpack_block(
    blocks: pa.RecordBatch | pa.Table, row_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into its word hashes and per-document word counts."""
    (lengths,) = row_to_arrays(blocks, row_index, "lengths")
    byte_planes = pa.decompress(
        blocks["word_ids"][row_index].as_buffer(), 4 * lengths.sum(), "zstd"
    )
    word_ids = np.frombuffer(
        np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.tobytes(), "<i4"
    )
    return (
        np.frombuffer(blocks["vocabulary"][row_index].as_py(), "<u8")[word_ids],
        lengths,
    )


def _hash_ngrams(
    hashes: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and hashes of all n-grams that fit within a single document."""
    starts = concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.maximum(lengths - (n - 1), 0)
    )
    return starts + (n - 1), window_hashes(hashes, n)[starts]


def _sorted_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned hashes, returning the sorted values and their original indices.

    Sorting values is several times faster than ``argsort``, so each hash's low bits are replaced
    with its index. A second sort fixes the rare hashes that differ only in those bits.
    """
    index_bits = len(hashes).bit_length()
    keys = hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    sort_indices = keys.view(np.int64) & ((1 << index_bits) - 1)
    nearly_sorted = hashes[sort_indices]
    if (nearly_sorted[:-1] <= nearly_sorted[1:]).all():
        return nearly_sorted, sort_indices
    sort_indices = sort_indices[nearly_sorted.argsort(kind="stable")]
    return hashes[sort_indices], sort_indices


def _hash_range_ids(ngrams: np.ndarray, num_tasks: int) -> np.ndarray:
    return ((ngrams >> 32) * (num_tasks * RANGES_PER_TASK) >> 32).astype(np.int32)


def _counts_per_word(
    hashes: np.ndarray,
    lengths: np.ndarray,
    matches: pa.Table,
    n: int,
    num_tasks: int,
    leave_one_out: bool,
) -> np.ndarray:
    """For each word in a block, return how often the n-gram ending there occurs in other documents."""
    ends, ngrams = _hash_ngrams(hashes, lengths, n)
    ngrams, sort_indices = _sorted_hashes(ngrams)
    positions = ends[sort_indices]
    offsets = run_offsets(ngrams)
    unique_ngrams = ngrams[offsets[:-1]]
    block_counts = np.diff(offsets)
    matches = matches.filter(matches["n"].to_numpy() == n)
    gaps, external_counts = (
        matches[name].combine_chunks() for name in ("gaps", "counts")
    )
    sizes = gaps.value_lengths().to_numpy()
    cumulative_gaps = lengths_to_offsets(gaps.flatten().to_numpy())
    range_starts = _hash_range_ids(unique_ngrams, num_tasks).searchsorted(
        matches["range"].to_numpy()
    )
    slots = (
        np.repeat(range_starts - cumulative_gaps[lengths_to_offsets(sizes)[:-1]], sizes)
        + cumulative_gaps[1:]
    )

    totals = block_counts * leave_one_out
    counts = np.zeros(len(hashes), np.int64)
    totals[slots] += external_counts.flatten().to_numpy()
    other_doc_counts = np.repeat(totals, block_counts)
    if leave_one_out:
        same_doc_counts = np.diff(
            run_offsets(ngrams, parent_indices(lengths)[positions])
        )
        other_doc_counts -= np.repeat(same_doc_counts, same_doc_counts)
    counts[positions] = other_doc_counts
    return counts


def _sum_log_scores(
    counts_by_order: list[np.ndarray],
    lengths: np.ndarray,
    corpus_sizes: np.ndarray,
    backoff: float,
) -> dict[str, np.ndarray | pa.Array]:
    """Score each word by its highest-order known n-gram and sum the log scores per document."""
    doc_indices = parent_indices(lengths)
    num_levels = len(counts_by_order) + 1
    context_counts = corpus_sizes[doc_indices]
    frequencies = 1 / (context_counts + 1)
    orders = np.zeros(len(doc_indices), np.int64)
    for n, counts in enumerate(counts_by_order, start=1):
        seen = np.flatnonzero((counts > 0) & (context_counts > 0))
        frequencies[seen], orders[seen] = counts[seen] / context_counts[seen], n
        context_counts = np.roll(counts, 1)
    backoff_steps = np.minimum(concat_ranges(1, lengths), len(counts_by_order)) - orders
    log_scores = np.log10(frequencies) + backoff_steps * np.log10(backoff)
    order_counts = np.bincount(
        doc_indices * num_levels + orders, minlength=len(lengths) * num_levels
    )
    return {
        "log10_score": np.bincount(doc_indices, log_scores, len(lengths)).astype(
            np.float64
        ),
        "order_counts": to_list_array(
            np.arange(len(lengths) + 1) * num_levels, order_counts
        ),
    }
