"""Tokenize text in Spark tasks using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. If the tokenizer never merges across spaces, each worker
encodes a distinct word once and caches its token ids.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from txnrisk.llm.batches import build_binary_column, flatten_binary_column

ID_TYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 64
_WORDS_PER_CALL = 20_000
_PROBE_TEXT = b" It's a  test of the,\n\n spaces : 12 345 (x) \t y.\nEnd.z,'s \n"

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(path: str) -> int:
    """Return the largest token id in a tokenizer file, plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def _find_byte_level_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries and the context-independent split points of byte-level tokenizers.

    Splits occur before a space adjacent to a printable ASCII character, on both sides of a line
    feed between two such characters, and between an ASCII letter and a comma or full stop.
    """
    prev_byte, byte = data[:-2], data[1:-1]
    printable = (data > 0x20) & (data < 0x7F)
    follows_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_interior = np.ones(len(data) + 1, bool)
    is_interior[offsets] = is_interior[offsets - 1] = False
    line_feed = (byte == 0x0A) & printable[:-2] & printable[2:] & is_interior[1:-2]
    space = (byte == 0x20) & (printable[:-2] | printable[2:]) & is_interior[1:-2]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        space | line_feed | (follows_letter & ((byte == ord(",")) | (byte == ord("."))))
    )
    is_boundary[2:-1] |= line_feed
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder(ABC):
    """Base class for encoders that cache token ids per word.

    Per-word encoding is enabled only if it matches full-text encoding on a probe text.
    """

    def __init__(self, by_word: bool, cached_words: int):
        self._known: dict[bytes, bytes] = {}
        self._capacity = cached_words
        self._by_word = False
        expected_ids = self._ids_of([_PROBE_TEXT])
        self._by_word = by_word
        self._by_word &= [
            self.encode(pa.array([_PROBE_TEXT]))[0].tobytes()
        ] == expected_ids
        self._known.clear()

    @abstractmethod
    def _word_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text offsets plus the word boundaries that no token spans."""

    @abstractmethod
    def _ids_of(self, segments: list[bytes]) -> list[bytes]:
        """Return the token ids for each segment (a word or a full text)."""

    def _look_up(self, words: list[bytes]) -> pa.Array:
        word_ids = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(word_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._ids_of([words[index] for index in indices])
            ):
                word_ids[index] = ids
                if (
                    len(self._known) < self._capacity
                    and len(words[index]) <= _MAX_CACHED_WORD_BYTES
                ):
                    self._known[words[index]] = ids
        return pa.array(word_ids, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary text column into concatenated token ids and per-text offsets."""
        data, offsets = flatten_binary_column(texts)
        boundaries = (
            self._word_edges(data, offsets) if self._by_word else np.unique(offsets)
        )
        words = build_binary_column(data, boundaries).dictionary_encode()
        distinct_ids = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_offsets = flatten_binary_column(distinct_ids.take(words.indices))
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )


class Encoder(WordEncoder):
    """Produces the same ids as ``Tokenizer.encode`` with ``add_special_tokens=False``.

    Special-token strings in the input are treated as ordinary text. Invalid UTF-8 bytes are
    encoded as U+FFFD.
    """

    def __init__(self, definition: str, cached_words: int = _MAX_CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__(
            "ByteLevel" in repr(self._tokenizer.pre_tokenizer), cached_words
        )

    def _word_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _find_byte_level_boundaries(data, offsets)

    def _ids_of(self, segments: list[bytes]) -> list[bytes]:
        texts = [segment.decode(errors="replace") for segment in segments]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def broadcast_encoder(spark: SparkSession, path: str) -> EncodeFn:
    """Broadcast the tokenizer and return an ``Encoder.encode`` wrapper for use in tasks.

    The tokenizer file only needs to exist on the driver.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Workers reuse broadcast values across tasks, which also preserves the word cache.
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"].encode(texts)

    return encode


def append_eos_ids(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
