"""Text and word utilities for Spark columns and for Arrow batches within a task.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    struct,
    trim,
)

from landfall.functions.text import column

WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Text bytes a task processes at once, unless a single text is larger. Working arrays take 20x this.
MAX_SLICE_BYTES = 4 << 20


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in each text."""
    return regexp_count(text, lit(WORD)).cast("bigint")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, WHITESPACE_PATTERN, " "))


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. A larger text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = (end_offsets[start - 1] if start else 0) + max_bytes
        stop = max(int(np.searchsorted(end_offsets, limit, side="right")), start + 1)
        yield slice(start, stop)
        start = stop


def map_text_batches(
    function: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_columns: Column,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Run a function as an Arrow UDF over size-bounded slices of non-null text and extra columns."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch.flatten()
            for row_slice in iter_batch_slices(arguments[0], max_bytes):
                yield function(*[argument[row_slice] for argument in arguments])

    arguments = [
        col.alias(f"argument_{index}")
        for index, col in enumerate([text, *extra_columns])
    ]
    # Mark the UDF nondeterministic, or Spark inlines it into filters on its result and runs it twice.
    return arrow_udf(apply_to_slices, result_type).asNondeterministic()(
        struct(*arguments)
    )


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, whose ``split`` and ``lower`` methods are ASCII-only."""
    return as_list(texts.cast(pa.large_binary()))


class TokenizedWords(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded with a per-batch vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by vocabulary id, over the words of each text."""
        return np.bincount(self.owners, values[self.ids], len(self.lengths)).astype(
            np.float64
        )

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        """Return the XXH64 hash of each vocabulary entry."""
        hashes = map(
            xxhash.xxh64_intdigest, to_utf8_bytes(self.vocabulary), repeat(seed)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split non-null texts into words."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word).dictionary_encode()
    lengths = np.bincount(text_indices, minlength=len(texts))
    return TokenizedWords(
        words.dictionary, words.indices.to_numpy(), text_indices, lengths
    )
