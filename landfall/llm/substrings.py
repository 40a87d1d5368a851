"""Exact substring deduplication using suffix automata over reference shards.

Reference passages, which later text may duplicate, are split into shards of bounded size, and a
suffix automaton is built for each shard. Text is streamed through an automaton to compute its
matching statistics, and every maximal match that meets the length threshold is removed.

Matching all text against all shards would be quadratic, so windows are routed by anchor. A window's
anchor is the minimum hash of its shorter word n-grams (winnowing: Schleimer, Wilkerson and Aiken,
SIGMOD 2003). Equal windows have equal anchors, so a window is sent only to the shard in which its
anchor first occurs. The few unmatched windows can still duplicate one another, so they get a second
pass with the full window as the anchor. Hashes are used only for routing: removal is decided by
comparing the words themselves.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from landfall.functions.text import column
from landfall.llm import suffix_automaton
from landfall.llm.arrays import lengths_to_offsets, run_offsets, window_hashes
from landfall.llm.suffix_automaton import Matcher, build_automaton
from landfall.llm.tables import attach, id_nulls_last, store, with_struct_fields
from landfall.llm.texts import (
    map_text_batches,
    iter_batch_slices,
    split_words,
    sanitize_text,
    to_utf8_bytes,
)
from landfall.operators.joins import get_broadcast_limit, fits_broadcast, join_lookup
from landfall.operators.reshape import repartition_for_fanout, union_all

MIN_WORDS = 20

# Average reference words per shard, and the words one task streams through it, in shard sizes.
SHARD_WORDS = 50_000
STREAM_SHARDS = 4

# Reference text is sharded in chunks of this many words, so long documents are distributed too.
STRETCH_WORDS = 4096

# Documents are ordered by ``doc``, with ``tie`` as the tiebreaker for those that share an id.
DOCUMENT_KEY = ["doc", "tie"]
POSITION_KEY = [*DOCUMENT_KEY, "start"]
PASSAGE_SCHEMA = "doc bigint, tie bigint, start bigint, words bigint, text binary"


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans`` (in word positions).

    A word and its trailing whitespace are removed if the word is in a window of ``min_words``
    consecutive words that also starts earlier, either in the same document or in one with a smaller
    id. Matching uses the original input, so first occurrences are kept unless they overlap a
    duplicate.

    Null text is treated as empty, and text shorter than ``min_words`` is unchanged. Texts are never
    truncated. Null ids sort last. Different texts with the same id are ordered by hash; duplicate
    rows count as one document and get the same result. Empty input gives empty output. Other
    columns pass through, nulls included, unless replaced by an output column of the same name.
    """
    doc = id_nulls_last(doc_id)
    content = sanitize_text(text)
    has_duplicate_ids = (
        not docs.groupBy(doc).count().where(column("count") > 1).isEmpty()
    )
    keys = {
        "doc": doc,
        "tie": xxhash64(content) if has_duplicate_ids else lit(0).cast("bigint"),
    }
    passages = docs.select(
        *keys.values(), lit(0).cast("bigint"), content.cast("binary")
    )
    passages = passages.toDF(*POSITION_KEY, "text")
    matches = _find_duplicate_passages(
        passages.distinct() if has_duplicate_ids else passages, min_words, shard_words
    )
    span_list = collect_list(array("start", "words"))
    spans, _ = store(matches.groupBy(*keys).agg(span_list.alias("removed_spans")))
    result_schema = (
        "kept_text string, n_words bigint, n_removed bigint, "
        "removed_spans array<struct<start: bigint, end: bigint>>"
    )
    result_struct = map_text_batches(
        _remove_spans, result_schema, content, col("removed_spans")
    )
    return with_struct_fields(attach(docs, keys, spans), result_struct)


def _find_duplicate_passages(
    passages: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Given full documents, return passages covering exactly the windows that also start earlier.

    After the second pass only windows with hash collisions remain. Each pass uses a new seed.
    """
    matches = []
    passage_struct = struct("start", "text")
    documents = passages.select(*DOCUMENT_KEY, array(passage_struct).alias("passages"))
    while not matches or not passages.isEmpty():
        anchor_words = min_words if matches else math.ceil(min_words / 2)
        routes = _route_windows(passages, min_words, anchor_words, seed=len(matches))
        extract_passages = partial(_extract_passages, min_words=min_words)
        schema = f"{PASSAGE_SCHEMA}, stretch bigint, is_reference boolean"
        routed, _ = store(
            documents.join(routes, DOCUMENT_KEY).mapInArrow(extract_passages, schema)
        )
        match_results, _ = store(_match_against_shards(routed, min_words, shard_words))
        matches.append(match_results.where("is_repeat"))
        passages = match_results.where("NOT is_repeat").select(*POSITION_KEY, "text")
        sorted_passages = sort_array(collect_list(passage_struct))
        documents = passages.groupBy(*DOCUMENT_KEY).agg(
            sorted_passages.alias("passages")
        )
    return union_all(matches)


def _route_windows(
    passages: DataFrame, min_words: int, anchor_words: int, seed: int
) -> DataFrame:
    """List each document's window runs with a repeated anchor, and the chunk where it first occurs."""
    find_anchors = partial(
        _find_anchors, min_words=min_words, anchor_words=anchor_words, seed=seed
    )
    schema = "anchor bigint, doc bigint, tie bigint, start bigint, windows int"
    anchors, _ = store(passages.mapInArrow(find_anchors, schema))
    position = struct(*POSITION_KEY)
    first_occurrences = (
        anchors.groupBy("anchor")
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .where("occurrences > 1")
        .select("anchor", "first")
    )
    chunk_id = xxhash64(
        "first.doc", "first.tie", floor(col("first.start") / STRETCH_WORDS)
    )
    route = array("start", "windows", chunk_id, (position == col("first")).cast("int"))
    routed = join_lookup(anchors, first_occurrences, ["anchor"], "inner", small=False)
    routes = sort_array(collect_list(route)).alias("routes")
    return store(routed.groupBy(*DOCUMENT_KEY).agg(routes))[0]


def _match_against_shards(
    routed: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Build automata from the reference passages and match all other passages against them.

    The automata are broadcast if an upper bound on their size is within the broadcast limit.
    Otherwise each is replicated only to the tasks that have text for it. In both cases, hot shards
    are salted across multiple tasks.
    """
    references = routed.where("is_reference")
    sizes = references.agg(F.sum(col("words") + 2), F.sum(F.length("text"))).first()
    num_symbols, text_bytes = (size or 0 for size in sizes)
    shard = pmod("stretch", lit(num_symbols // shard_words + 1)).alias("shard")
    candidates = routed.where("NOT is_reference").select(
        shard, *POSITION_KEY, "words", "text"
    )
    num_streams = ceil(F.sum("words") / (STREAM_SHARDS * shard_words))
    stream_counts, num_shards = store(
        candidates.groupBy("shard").agg(num_streams.alias("streams"))
    )

    def join_stream_counts(passages: DataFrame) -> DataFrame:
        return join_lookup(
            passages,
            stream_counts,
            ["shard"],
            "inner",
            small=fits_broadcast(stream_counts, num_shards),
        )

    automata = (
        repartition_for_fanout(
            join_stream_counts(references.select(shard, *POSITION_KEY, "text")), "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            _build_shard_automaton,
            f"shard bigint, streams bigint, {suffix_automaton.SCHEMA}",
        )
    )
    salted = join_stream_counts(candidates).withColumn(
        "stream", pmod(xxhash64(*POSITION_KEY), "streams")
    )
    streams = (
        repartition_for_fanout(salted, "shard", "stream")
        .groupBy("shard", "stream")
        .agg(collect_list(struct(*POSITION_KEY, "text")).alias("passages"))
    )
    if (
        num_symbols * suffix_automaton.MAX_BYTES_PER_SYMBOL + text_bytes
        <= get_broadcast_limit(routed)
    ):
        joined = streams.join(broadcast(automata), "shard")
    else:
        stream_ids = explode(sequence(lit(0), col("streams") - 1))
        joined = streams.join(
            automata.withColumn("stream", stream_ids), ["shard", "stream"]
        )
    match_passages = partial(_match_passages, min_words=min_words)
    schema = f"{PASSAGE_SCHEMA}, is_repeat boolean"
    return joined.drop("shard", "stream", "streams").mapInArrow(match_passages, schema)


def _find_anchors(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share an anchor position."""
    for passages in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        words = split_words(passages["text"].cast(pa.large_string()))
        hashes = window_hashes(words.vocabulary_hashes(seed)[words.ids], anchor_words)
        num_windows = max(len(words.ids) - min_words + 1, 0)
        min_hashes = hashes[:num_windows].copy()
        anchor_offsets = np.zeros(num_windows, np.int32)
        for offset in range(1, min_words - anchor_words + 1):
            np.putmask(
                anchor_offsets,
                hashes[offset : offset + num_windows] < min_hashes,
                offset,
            )
            np.minimum(
                min_hashes, hashes[offset : offset + num_windows], out=min_hashes
            )
        window_starts = np.flatnonzero(
            words.owners[:num_windows] == words.owners[min_words - 1 :]
        )
        runs = run_offsets(window_starts + anchor_offsets[window_starts])
        run_starts = window_starts[runs[:-1]]
        passage_indices = words.owners[run_starts]
        base_offsets = (
            lengths_to_offsets(words.lengths)[:-1] - passages["start"].to_numpy()
        )
        yield pa.record_batch(
            {
                "anchor": min_hashes[run_starts].view(np.int64),
                **{name: passages[name].take(passage_indices) for name in DOCUMENT_KEY},
                "start": run_starts - base_offsets[passage_indices],
                "windows": np.diff(runs).astype(np.int32),
            }
        )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Extract the routed windows as passages, merging adjacent windows with the same route."""
    for documents in batches:
        keys = zip(*[documents[name].to_pylist() for name in DOCUMENT_KEY])
        output_rows = []
        for key, passages, routes in zip(
            keys, documents["passages"], documents["routes"]
        ):
            passage_starts = passages.values.field("start").to_numpy()
            words = [
                text.split() for text in to_utf8_bytes(passages.values.field("text"))
            ]
            starts, window_counts, *route_fields = (
                routes.values.flatten().to_numpy().reshape(-1, 4).T
            )
            passage_indices = passage_starts.searchsorted(starts, side="right") - 1
            offsets = starts - passage_starts[passage_indices]
            ends = offsets + window_counts + min_words - 1
            runs = run_offsets(
                passage_indices,
                starts - lengths_to_offsets(window_counts)[:-1],
                *route_fields,
            )
            for first, last in zip(runs[:-1], runs[1:] - 1):
                passage_words = words[passage_indices[first]][
                    offsets[first] : ends[last]
                ]
                chunk_id, is_reference = (field[first] for field in route_fields)
                passage = (
                    *key,
                    starts[first],
                    len(passage_words),
                    b" ".join(passage_words),
                )
                output_rows.append((*passage, chunk_id, bool(is_reference)))
        yield _to_passage_batch(output_rows, "stretch", "is_reference")


def _build_shard_automaton(passages: pa.Table) -> pa.Table:
    shard_columns = {name: passages[name][:1] for name in ("shard", "streams")}
    return pa.table(shard_columns | build_automaton(_iter_passages(passages)))


def _match_passages(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit each passage's maximal spans of windows with and without an earlier match in its shard."""
    for batch, row in ((batch, row) for batch in batches for row in range(len(batch))):
        matcher, output_rows = Matcher(batch, row), []
        passages = pa.RecordBatch.from_struct_array(batch["passages"][row].values)
        for doc, tiebreaker, start, text in _iter_passages(passages):
            words = text.split()
            match_lengths = matcher.matching_statistics(doc, tiebreaker, start, words)
            repeat_mask = match_lengths[min_words - 1 :] >= min_words
            runs = list(pairwise(run_offsets(repeat_mask).tolist()))
            for is_repeat in (True, False):
                spans = [
                    (a, b + min_words - 1)
                    for a, b in runs
                    if repeat_mask[a] == is_repeat
                ]
                for span_start, span_end in _merge_spans(spans):
                    unmatched = (
                        b"" if is_repeat else b" ".join(words[span_start:span_end])
                    )
                    output_rows.append(
                        (
                            doc,
                            tiebreaker,
                            start + span_start,
                            span_end - span_start,
                            unmatched,
                            is_repeat,
                        )
                    )
        yield _to_passage_batch(output_rows, "is_repeat")


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _iter_passages(
    passages: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, int, int, bytes]]:
    return zip(
        *[passages[name].to_pylist() for name in POSITION_KEY],
        to_utf8_bytes(passages["text"]),
    )


def _to_passage_batch(rows: list[tuple], *extra_columns: str) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(pa.array, zip(*rows))),
        [*POSITION_KEY, "words", "text", *extra_columns],
    )


def _remove_spans(texts: pa.Array, matches: pa.Array) -> pa.StructArray:
    """Merge each text's (start, length) matches into maximal spans and remove them from the text."""
    results = []
    for text, text_matches in zip(to_utf8_bytes(texts), matches.to_pylist()):
        spans = _merge_spans(
            (start, start + length) for start, length in text_matches or []
        )
        data = np.frombuffer(b" " + text, np.uint8)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        word_starts = np.append(
            np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
        )
        boundaries = [
            0,
            *(word_starts[word_index] for span in spans for word_index in span),
            len(text),
        ]
        kept_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        num_removed = sum(end - start for start, end in spans)
        results.append((kept_text, len(word_starts) - 1, num_removed, spans))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    field_types = {
        "kept_text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
    }
    return pa.array(
        results, pa.struct(field_types | {"removed_spans": pa.list_(span_type)})
    )
