"""Suffix automaton for one reference shard (Blumer et al., 1985), stored in flat arrays."""

from bisect import bisect_left
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa

from landfall.llm.arrays import row_to_arrays, to_single_row, parent_indices

SCHEMA = (
    "vocabulary binary, docs array<bigint>, ties array<bigint>, links array<int>, "
    "lengths array<int>, first_ends array<bigint>, edge_keys array<bigint>, edge_targets array<int>"
)

# Each symbol adds at most two 16-byte states and three 12-byte edges.
MAX_BYTES_PER_SYMBOL = 68

# Sentinel between passages. It never equals a word, so matches cannot cross it.
SEPARATOR = b"\n"

# A corpus position stores the word's offset within its document in these low bits. The high bits
# rank the document: odd for documents in the shard, even for all documents that sort between them.
POSITION_BITS = 32


def build_automaton(
    passages: Iterable[tuple[int, int, int, bytes]],
) -> dict[str, pa.Array]:
    """Build an automaton from (doc, tiebreaker, start, text) passages, as one row of ``SCHEMA``."""
    words, positions, documents = [], [], []
    for doc, tiebreaker, start, text in sorted(passages):
        if documents[-1:] != [(doc, tiebreaker)]:
            documents.append((doc, tiebreaker))
        position = (2 * len(documents) - 1 << POSITION_BITS) + start
        if not positions or positions[-1] + 1 < position:
            words.append(SEPARATOR)
            positions.append(position - 1)
        new_words = text.split()[positions[-1] + 1 - position :]
        words += new_words
        positions += range(positions[-1] + 1, positions[-1] + 1 + len(new_words))

    word_ids = {word: word_id for word_id, word in enumerate(dict.fromkeys(words))}
    edges, links, lengths, first_ends = _build_states(
        map(word_ids.get, words), positions
    )
    labels = np.fromiter(chain.from_iterable(edges), np.int64)
    docs, tiebreakers = np.array(documents, np.int64).T
    return {"vocabulary": pa.array([b" ".join(word_ids)])} | to_single_row(
        docs=docs,
        ties=tiebreakers,
        links=np.array(links, np.int32),
        lengths=np.array(lengths, np.int32),
        first_ends=np.array(first_ends, np.int64),
        edge_keys=labels * len(edges) + parent_indices(list(map(len, edges))),
        edge_targets=np.fromiter(
            chain.from_iterable(map(dict.values, edges)), np.int32
        ),
    )


def _build_states(
    symbols: Iterable[int], positions: list[int]
) -> tuple[list, list, list, list]:
    """Return each state's edges, suffix link, maximum length and first end position."""
    edges = [{}]
    links = [-1]
    lengths = [0]
    first_ends = [-1]
    last = 0

    def add_state(out_edges: dict, link: int, length: int, first_end: int) -> int:
        edges.append(out_edges)
        links.append(link)
        lengths.append(length)
        first_ends.append(first_end)
        return len(edges) - 1

    for symbol, position in zip(symbols, positions):
        state = last
        last = add_state({}, 0, lengths[last] + 1, position)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = edges[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone_edges = edges[target].copy()
            clone = add_state(
                clone_edges, links[target], lengths[state] + 1, first_ends[target]
            )
            links[last] = links[target] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = links[state]
    return edges, links, lengths, first_ends


class Matcher:
    """Matches word sequences against a suffix automaton loaded from one row of a batch."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        def read_columns(*names: str) -> list[list[int]]:
            return [values.tolist() for values in row_to_arrays(batch, row, *names)]

        self.documents = list(zip(*read_columns("docs", "ties")))
        self.links, self.lengths, self.first_ends = read_columns(
            "links", "lengths", "first_ends"
        )
        self.edges = dict(zip(*read_columns("edge_keys", "edge_targets")))
        vocabulary = batch["vocabulary"][row].as_py().split(b" ")
        self.first_keys = {
            word: word_id * len(self.links) for word_id, word in enumerate(vocabulary)
        }

    def matching_statistics(
        self, doc: int, tiebreaker: int, start: int, words: list[bytes]
    ) -> np.ndarray:
        """Return the length of the longest match in the shard that ends at each word.

        Only occurrences earlier in the corpus count as matches.
        """
        doc_index = bisect_left(self.documents, (doc, tiebreaker))
        is_in_shard = self.documents[doc_index : doc_index + 1] == [(doc, tiebreaker)]
        start_position = (2 * doc_index + is_in_shard << POSITION_BITS) + start
        get_target = self.edges.get
        first_ends = self.first_ends
        unknown_key = -len(self.links)
        match_lengths, state, length = [], 0, 0
        for position, word in enumerate(words, start_position):
            base_key = self.first_keys.get(word, unknown_key)
            while True:
                target = get_target(base_key + state)
                if target and first_ends[target] < position:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = self.links[state]
                length = self.lengths[state]
            match_lengths.append(length)
        return np.array(match_lengths)
