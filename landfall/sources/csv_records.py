"""Split CSV files with multiline quoted values into records.

Spark would read each multiline file in a single task. Here, a first pass computes how each block
changes the quote state, which determines whether each block starts inside a quoted value. A second
pass assembles each block's lines into records. Only records at block boundaries are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    left,
    length,
    lit,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from landfall.functions.fields import ends_inside_quotes
from landfall.sources.parquet import write_low_cardinality_partitions
from landfall.sources.storage import escape_glob
from landfall.workspace import checkpoint, generate_temp_path

BLOCK_KEYS = ["file", "block", "block_length"]
FRAGMENT_SCHEMA = "file bigint, block bigint, place bigint, starts boolean, value string, at_edge boolean"


def split_records(
    spark: SparkSession, path: str, sep: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Return the file headers and the data records, each as ``value`` without the line ending.

    LF and CRLF line endings may be mixed. Blank lines between records are dropped.
    """
    value = col("value")
    lines_df = spark.read.text(escape_glob(path), lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_block_length").alias("block_length"),
        ends_inside_quotes(value, sep).alias("opens"),
        ends_inside_quotes(concat(lit('"'), value), sep).alias("stays"),
        value,
    )
    # Safe to broadcast: one row per block, no more than the driver already holds to plan the scan.
    with_state_df = lines_df.join(
        broadcast(_compute_block_quote_states(lines_df.drop("value"))),
        BLOCK_KEYS,
        "left",
    )
    fragments_df = write_low_cardinality_partitions(
        with_state_df.mapInArrow(_iter_record_fragments, FRAGMENT_SCHEMA),
        generate_temp_path(spark, "csv"),
        "at_edge",
    )

    def clean_records(df: DataFrame) -> DataFrame:
        without_cr = when(
            value.endswith("\r"), left(value, length(value) - 1)
        ).otherwise(value)
        return df.withColumn("value", without_cr).where(trim(value) != "")

    file_window = Window.partitionBy("file")
    sorted_fragments = sort_array(collect_list(struct("block", "value")))["value"]
    boundary_df = checkpoint(
        fragments_df.where("at_edge")
        .withColumn(
            "record", count_if("starts").over(file_window.orderBy("block", "place"))
        )
        .groupBy("file", "record")
        .agg(array_join(sorted_fragments, "\n").alias("value"))
        .transform(clean_records)
        .select(
            value,
            (col("record") == F.min("record").over(file_window)).alias("is_header"),
        )
    )
    interior_df = clean_records(fragments_df.where("NOT at_edge").select(value))
    headers_df, boundary_data_df = (
        boundary_df.where(col("is_header") == flag) for flag in (True, False)
    )
    return headers_df.select(value), interior_df.union(boundary_data_df.select(value))


def _compute_block_quote_states(lines_df: DataFrame) -> DataFrame:
    """Return one row per block, with ``starts_inside`` set if it starts inside a quoted value."""

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            opens_quote, stays_quoted = (
                _propagate_quote_state(block, start_state)[-1:]
                for start_state in (False, True)
            )
            yield pa.record_batch(
                [*block.select(BLOCK_KEYS)[:1].columns, opens_quote, stays_quoted],
                block.schema,
            )

    def resolve_start_states(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        start_states = np.append(False, _propagate_quote_state(blocks, False)[:-1])
        return blocks.select(BLOCK_KEYS).append_column(
            "starts_inside", pa.array(start_states)
        )

    key_schema = ", ".join(f"{name} bigint" for name in BLOCK_KEYS)
    return (
        lines_df.mapInArrow(
            summarize_blocks, f"{key_schema}, opens boolean, stays boolean"
        )
        .groupBy("file")
        .applyInArrow(resolve_start_states, f"{key_schema}, starts_inside boolean")
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup a task's Arrow batches into one batch per file block."""

    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key_changes = np.diff(batch["file"].to_numpy()) | np.diff(
            batch["block"].to_numpy()
        )
        offsets = [0, *np.flatnonzero(key_changes) + 1, len(batch)]
        return (
            batch[start:end] for start, end in zip(offsets, offsets[1:]) if end > start
        )

    chunks = (chunk for batch in batches for chunk in split_by_block(batch))
    for _, block_chunks in groupby(
        chunks, lambda chunk: (chunk["file"][0], chunk["block"][0])
    ):
        yield pa.concat_batches(list(block_chunks))


def _propagate_quote_state(
    transitions: pa.RecordBatch | pa.Table, starts_inside: bool
) -> np.ndarray:
    """Return whether a quoted value is open after each consecutive line or block.

    Each row is a state transition: ``opens`` is its end state if it starts outside quotes, and
    ``stays`` is its end state if it starts inside. A transition therefore either resets the state
    to a constant, toggles it, or leaves it unchanged.
    """
    opens_quote, stays_quoted = (
        np.append(starts_inside, transitions[name]) for name in ("opens", "stays")
    )
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(len(opens_quote)), 0)
    )
    return (opens_quote[last_reset] ^ toggle_parity[last_reset] ^ toggle_parity)[1:]


def _iter_record_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's records. Those flagged ``at_edge`` may be headers or partial records."""
    for block in _iter_blocks(batches):
        starts_inside = block["starts_inside"][0].as_py()
        if starts_inside is None:
            raise RuntimeError(
                "The files or their split into blocks changed during the read"
            )
        end_offsets = (
            np.flatnonzero(~_propagate_quote_state(block, starts_inside)[:-1]) + 1
        )
        record_lines = pa.LargeListArray.from_arrays(
            np.r_[0, end_offsets, len(block)], block["value"]
        )
        fragments = pc.binary_join(record_lines, pa.scalar("\n", block["value"].type))
        indices = np.arange(len(fragments))
        first_non_blank = np.argmax(pc.not_equal(pc.ascii_trim(fragments, " \r"), ""))
        yield pa.record_batch(
            {
                "file": block["file"][: len(fragments)],
                "block": block["block"][: len(fragments)],
                "place": indices,
                "starts": indices >= starts_inside,
                "value": fragments,
                "at_edge": (indices <= first_non_blank) | (indices == indices[-1]),
            }
        )
