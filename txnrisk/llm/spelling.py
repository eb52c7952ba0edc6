"""Tokenizers whose tokens map back to the bytes of a text: byte-level BPE and SentencePiece."""

from __future__ import annotations

import itertools
from array import array

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from txnrisk.llm.batches import flatten_binary_column
from txnrisk.llm.tokenizing import Encoder, WordEncoder

# Appended to a SentencePiece model, this sets normalizer_spec.add_dummy_prefix to false.
_DISABLE_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_PIECE_SPACE = "▁"
# Sized for two encoders sharing one worker's memory.
_WORD_CACHE_SIZE = 300_000


def _byte_level_alphabet() -> dict[str, int]:
    """Map visible Latin-1 characters to their own byte, and characters from U+0100 to the rest."""
    substitutes = map(chr, itertools.count(256))
    is_visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    return {
        chr(byte) if is_visible[byte] else next(substitutes): byte
        for byte in range(256)
    }


class ByteLevelEncoder(Encoder):
    """Encoder for a byte-level ``tokenizers`` file. ``spellings`` maps token ids to bytes."""

    def __init__(self, definition: bytes):
        super().__init__(definition.decode(), _WORD_CACHE_SIZE)
        alphabet = _byte_level_alphabet()
        vocabulary = self._tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            is_byte_level = all(map(alphabet.__contains__, token))
            token_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        self.spellings = pa.array(token_bytes, pa.large_binary())


class SentencePieceEncoder(WordEncoder):
    """Encoder for a SentencePiece model. ``spellings`` maps token ids to bytes.

    Each text must already start with the dummy prefix space that the model would add.
    """

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        self._word_model = SentencePieceProcessor(
            model_proto=definition + _DISABLE_DUMMY_PREFIX
        )
        token_ids = range(self._model.get_piece_size())
        self.spellings = pa.array(map(self._spelling, token_ids), pa.large_binary())

        # It is safe to split between two bytes that are never adjacent within a piece or character.
        data, offsets = flatten_binary_column(self.spellings)
        interior = np.setdiff1d(np.arange(len(data)), offsets)
        can_split = np.ones((256, 256), bool)
        can_split[data[interior - 1], data[interior]] = can_split[:, 0x80:0xC0] = False
        self._parts_bytes = can_split.ravel()
        super().__init__(by_word=True, cached_words=_WORD_CACHE_SIZE)

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(_PIECE_SPACE, " ").encode()

    def _word_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts_bytes[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, parts: list[bytes]) -> list[bytes]:
        texts = [part.decode(errors="replace") for part in parts]
        if self._by_word:
            encoded = self._word_model.encode(texts, num_threads=1)
        else:
            encoded = self._model.encode([text[1:] for text in texts], num_threads=1)
        return [array("I", ids).tobytes() for ids in encoded]


def load_spelling_encoder(definition: bytes) -> ByteLevelEncoder | SentencePieceEncoder:
    """Load an encoder from the contents of a tokenizer JSON file or a SentencePiece model."""
    return (ByteLevelEncoder if definition.startswith(b"{") else SentencePieceEncoder)(
        definition
    )
