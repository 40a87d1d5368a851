"""Vectorized byte-pair encoding (BPE) for batches of texts.

If two adjacent bytes never appear together in a vocabulary token, no merge can cross the boundary
between them. The fragments between such boundaries are independent, so they are merged together
with array operations and their tokens concatenated. Only normalization and pre-tokenization are
delegated to the tokenizer's pipeline, which has the Unicode tables used to build its vocabulary.
"""

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from landfall.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from landfall.llm.texts import as_list, to_utf8_bytes

MERGED_SYMBOL = -1

# Memory limit for each task's cache of encoded chunks.
CACHE_BYTES = 24 << 20

# Byte-level vocabularies map these bytes to the same code point, and the rest to 256 and above.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
UNPRINTABLE = [byte for byte in range(256) if byte not in PRINTABLE]
CHAR_TO_BYTE = np.array([*range(256), *UNPRINTABLE], np.uint8)
BYTE_TO_CHAR = [
    chr(byte if byte in PRINTABLE else 256 + UNPRINTABLE.index(byte))
    for byte in range(256)
]

UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Sample text split at word ends, used to validate that a tokenizer also splits there.
SAMPLE_CHUNKS = ("It's", " a", "  test.", "\n\nNo.", "\t42", " \r\n")


def vocab_chars_to_bytes(chars: str) -> np.ndarray:
    """Convert byte-level vocabulary characters to the bytes they represent."""
    return CHAR_TO_BYTE[np.frombuffer(chars.encode("utf-32-le"), np.uint32)]


def _safe_merge_mask(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Flag pairs with no lower-ranked merge within ``radius`` symbols on either side.

    Any token that consumed one of the pair's symbols first would have to start from such a merge.
    A run of identical pairs is flagged all or nothing, since its start determines which ones merge.
    """
    block_min = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), radius)), 1, "edge"
    )
    window_min = np.minimum.reduce([block_min[:-2], block_min[1:-1], block_min[2:]])
    is_local_min = ranks == np.repeat(window_min, radius)[: len(ranks)]
    runs = run_offsets(ranks)
    return np.repeat(np.logical_and.reduceat(is_local_min, runs[:-1]), np.diff(runs))


class Codec:
    """Byte-level BPE encoder and decoder, loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
            or any(map(model.get, UNSUPPORTED_MODEL_OPTIONS))
            or any(
                any(map(added.get, UNSUPPORTED_TOKEN_OPTIONS))
                for added in spec["added_tokens"]
            )
            or sum(map(self._pieces, SAMPLE_CHUNKS), [])
            != self._pieces("".join(SAMPLE_CHUNKS))
        ):
            raise ValueError(
                f"{path} is no plain byte-level BPE that splits where words end"
            )

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.special_ids = {
            added["content"]: added["id"] for added in spec["added_tokens"]
        }
        self.size = max((vocab | self.special_ids).values()) + 1
        self.inner_ids = np.array([vocab[char] for char in BYTE_TO_CHAR])
        self.final_ids = np.array([vocab[char + suffix] for char in BYTE_TO_CHAR])
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._read_merges(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64)
        )

        self.longest_token = max(len(token.removesuffix(suffix)) for token in vocab)
        self.joinable = np.zeros((256, 256), bool)
        id_to_bytes = [None] * self.size
        for token, token_id in (vocab | self.special_ids).items():
            id_to_bytes[token_id] = token.encode()
            if token not in self.special_ids:
                token_bytes = vocab_chars_to_bytes(token.removesuffix(suffix))
                self.joinable[token_bytes[:-1], token_bytes[1:]] = True
                if decoder:
                    id_to_bytes[token_id] = vocab_chars_to_bytes(token).tobytes()
        self.spellings = pa.array(id_to_bytes, pa.binary())
        self.separator = b"" if decoder else b" "
        self.memo = pa.array([], pa.large_string()), pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Each distinct chunk is encoded only once."""
        chunks, text_offsets = self._chunks(texts)
        cached_chunks, ids = self.memo
        dict_encoded = pa.concat_arrays([cached_chunks, chunks]).dictionary_encode()
        uncached_chunks = as_list(dict_encoded.dictionary[len(cached_chunks) :])
        ids = pa.concat_arrays([ids, self._encode_chunks(uncached_chunks)])
        if dict_encoded.dictionary.nbytes + ids.nbytes <= CACHE_BYTES:
            self.memo = dict_encoded.dictionary, ids
        encoded = ids.take(dict_encoded.indices[len(cached_chunks) :])
        return to_list_array(encoded.offsets.to_numpy()[text_offsets], encoded.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to texts, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < self.size)
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        token_bytes = to_list_array(offsets, self.spellings.take(flat_ids[is_known]))
        joined = as_list(pc.binary_join(token_bytes, self.separator))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _read_merges(self, merges: np.ndarray) -> None:
        left, right, self.merged_ids = merges.reshape(-1, 3).T
        self.ranks = pd.Index(left * self.size + right)
        # Merging all occurrences of a pair at once is valid only if it enables no earlier merge.
        rank = np.arange(len(left))
        rank_by_token = np.full(self.size, -1)
        rank_by_token[self.merged_ids] = rank
        if np.any(np.maximum(rank_by_token[left], rank_by_token[right]) > rank):
            raise ValueError("A merge comes before one that makes a part of it")

    def _pieces(self, chunk: str) -> list[str]:
        normalized = (
            self.normalizer.normalize_str(chunk)
            if self.normalizer is not None
            else chunk
        )
        return [piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(normalized)]

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at special tokens and word ends; return the chunks and per-text offsets."""
        encoded = to_utf8_bytes(texts)
        offsets = lengths_to_offsets(list(map(len, encoded)))
        joined = b"".join(encoded)
        data = np.frombuffer(joined, np.uint8)
        # A space or newline after visible ASCII or U+00C0 to U+07FF always ends a word.
        is_visible = (data > 0x20) & (data < 0x7F)
        is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
        if self.special_ids:
            longest_first = sorted(self.special_ids, key=len, reverse=True)
            special_pattern = re.compile(
                "|".join(map(re.escape, longest_first)).encode()
            )
            for start, end in zip(offsets, offsets[1:]):
                for match in special_pattern.finditer(joined, start, end):
                    is_boundary[match.start() : match.end()] = False
                    is_boundary[list(match.span())] = True
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(bounds), pa.py_buffer(joined)
        return pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *buffers
        ), bounds.searchsorted(offsets)

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        """Pre-tokenize chunks, split them where no merge can cross, and merge each fragment."""
        # Use a one-character placeholder for each special token.
        pretokenized = [
            ["x"] if chunk in self.special_ids else self._pieces(chunk)
            for chunk in chunks
        ]
        pieces = [piece for chunk_pieces in pretokenized for piece in chunk_pieces]
        piece_offsets = lengths_to_offsets(list(map(len, pieces)))
        data = vocab_chars_to_bytes("".join(pieces))
        last_positions = piece_offsets[1:] - 1
        symbols = self.inner_ids[data]
        symbols[last_positions] = self.final_ids[data[last_positions]]

        starts_fragment = np.ones(len(data), bool)
        starts_fragment[1:] = ~self.joinable[data[:-1], data[1:]]
        starts_fragment[piece_offsets[:-1]] = True
        self._merge(symbols, np.cumsum(starts_fragment))

        offsets = piece_offsets[lengths_to_offsets(list(map(len, pretokenized)))]
        for i, chunk in enumerate(chunks):
            if chunk in self.special_ids:
                symbols[offsets[i]] = self.special_ids[chunk]
        is_token = symbols != MERGED_SYMBOL
        return to_list_array(
            lengths_to_offsets(is_token)[offsets], symbols[is_token].astype(np.int32)
        )

    def _merge(self, symbols: np.ndarray, fragment_ids: np.ndarray) -> None:
        """Apply each fragment's lowest-ranked merge in place until no merges remain.

        On its own, this takes one pass per distinct merge in a long fragment. So once the pass
        count exceeds the longest token length, also apply merges that no earlier merge can affect.
        """
        no_merge = len(self.merged_ids)
        positions = np.arange(len(symbols))
        passes = 0
        while len(positions):
            current = symbols[positions]
            offsets = run_offsets(fragment_ids[positions])
            ranks = self.ranks.get_indexer(current * self.size + np.roll(current, -1))
            ranks[ranks < 0] = no_merge
            ranks[offsets[1:] - 1] = no_merge
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < no_merge
            should_merge = ranks == min_ranks
            passes = passes + 1
            if passes > self.longest_token:
                should_merge |= _safe_merge_mask(ranks, self.longest_token)
            merge_indices = np.flatnonzero(should_merge & (ranks < no_merge))
            # For self-overlapping pairs, as in 'aaa', merge every other position from the left.
            run_lengths = np.diff(
                run_offsets(merge_indices - np.arange(len(merge_indices)))
            )
            merge_indices = merge_indices[concat_ranges(0, run_lengths) % 2 == 0]
            symbols[positions[merge_indices]] = self.merged_ids[ranks[merge_indices]]
            symbols[positions[merge_indices + 1]] = MERGED_SYMBOL
            is_active[merge_indices + 1] = False
            positions = positions[is_active]
