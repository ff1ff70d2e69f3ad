"""Tokenize documents with a `tokenizers` vocabulary file and split long documents into pieces."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, make_valid_utf8
from tokenizers import Tokenizer

from dockledger.llm.arrays import (
    binary_array,
    dictionary_encode,
    flatten_to_bytes,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    hash_strings,
    struct_array,
)
from dockledger.llm.frames import map_texts
from dockledger.operators.columns import named

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 64

_IS_SEPARATOR = np.isin(np.arange(256), list(b" \n"))
# Bytes that never end a whitespace character. U+3000 is the highest whitespace code point, and U+180E used to be one.
_ENDS_WORD = ~np.isin(
    np.arange(256),
    [chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace() or c == 0x180E],
)


class CachingEncoder:
    """Encoder that caches token ids per distinct word and produces the same ids as tokenizing whole texts.

    A byte-level tokenizer never merges a word with the whitespace after it, so texts can be split there. Other
    tokenizers receive whole texts. The cache is bounded, and clearing it does not affect results.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = None
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer["add_prefix_space"]
                or config["normalizer"]
                or config["model"].get("dropout")
            )
            and all(_is_plain_word(token) for token in config["added_tokens"])
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts and the offsets delimiting each text."""
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            return self._ask(texts)
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(data <= ord(" "))
        is_boundary[candidates] = (
            _IS_SEPARATOR[data[candidates]] & _ENDS_WORD[data[candidates - 1]]
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words, codes = dictionary_encode(binary_array(data, word_offsets))
        entries = self._entries(words)
        starts = self._offsets[entries]
        sizes = self._offsets[entries + 1] - self._offsets[entries]
        starts, sizes = starts[codes], sizes[codes]
        return (
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(word_offsets, offsets)],
        )

    def _load(self) -> None:
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _forget(self) -> None:
        self._hashes, self._entry_of_hash = np.zeros(0, np.uint64), np.zeros(
            0, np.int32
        )
        self._ids, self._offsets = np.zeros(0, _TOKEN_ID_DTYPE), np.zeros(1, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache entry index, tokenizing and caching any misses."""
        if (
            len(self._hashes) > _REMEMBERED_WORDS
            or len(self._ids) > 8 * _REMEMBERED_WORDS
        ):
            self._forget()
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        is_cached = positions < len(self._hashes)
        is_cached[is_cached] = self._hashes[positions[is_cached]] == hashes[is_cached]

        entries = np.empty(len(words), np.int32)
        misses = order[~is_cached]
        entries[order[is_cached]] = self._entry_of_hash[positions[is_cached]]
        entries[misses] = len(self._hashes) + np.arange(len(misses))
        self._hashes = np.insert(
            self._hashes, positions[~is_cached], hashes[~is_cached]
        )
        self._entry_of_hash = np.insert(
            self._entry_of_hash, positions[~is_cached], entries[misses]
        )
        self._learn(words.take(misses))
        return entries

    def _learn(self, words: pa.Array) -> None:
        """Tokenize and cache words, batching them wherever concatenation preserves the word boundary."""
        data, offsets = flatten_to_bytes(words)
        inner_offsets = offsets[1:-1]
        is_batch_boundary = np.ones(len(offsets), bool)
        is_batch_boundary[1:-1] = ~(
            _IS_SEPARATOR[data[inner_offsets]] & _ENDS_WORD[data[inner_offsets - 1]]
        )
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._ask(binary_array(data, offsets[is_batch_boundary]))
        ends = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([text.decode()], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        ids = pa.array(id_lists, pa.large_list(pa.uint32()))
        return ids.flatten().to_numpy(), sizes_to_offsets(
            pc.list_value_length(ids).to_numpy()
        )


def tokenize_into_pieces(
    documents: DataFrame,
    max_piece_tokens: int,
    *,
    end_id: int,
    vocabulary: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: document id, zero-based `piece`, `start`, `length` and `ids` (little-endian uint32).

    `end_id` is appended to each document's token ids, so a null or empty text yields one token. Only documents
    longer than `max_piece_tokens` are split, and only the first piece can be shorter than that. Invalid UTF-8 is
    replaced with U+FFFD. Duplicate rows produce duplicate pieces, ids may be null, and other columns are ignored.

    `vocabulary` is a file read only on the driver. It defaults to `DEFAULT_VOCABULARY` in TOKENIZER_DIR.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        # Workers retain broadcast values between tasks, so an encoder cached there is reused.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        ids, offsets = broadcast.value["encoder"].encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        piece_counts = -(-sizes // max_piece_tokens)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (
            np.repeat(sizes - (piece_counts - 1) * max_piece_tokens, piece_counts)
            + piece_indices * max_piece_tokens
        )
        lengths = np.minimum(ends, max_piece_tokens)
        packed_ids = binary_array(
            ids.astype(_TOKEN_ID_DTYPE, copy=False),
            sizes_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize,
        )
        pieces = struct_array(
            piece=piece_indices.astype(np.int32),
            start=ends - lengths,
            length=lengths,
            ids=packed_ids,
        )
        return list_array(pieces, piece_counts)

    pieces = map_texts(
        tokenize_batch, _PIECES_SCHEMA, make_valid_utf8(named(text_column))
    )
    return documents.select(named(id_column), inline(pieces))


def _is_plain_word(added_token: dict) -> bool:
    """Return whether an added token matches the same way in an isolated word as in the full text."""
    content = added_token["content"]
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return (
        content.isascii() and content.split() == [content] and not is_context_sensitive
    )
