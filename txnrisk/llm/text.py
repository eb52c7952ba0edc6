"""Word splitting, lowercasing and content hashing shared by all operators."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.llm.batches import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def utf8(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty(column).cast("binary")


def digest(data: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of ``data``, for use as a content key."""
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` is in ``fold`` by its string's CRC-32. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split binary texts into a flat array of ASCII-lowercased words and per-text offsets."""
    lowercased = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    parts = pc.ascii_split_whitespace(lowercased)
    words = parts.flatten().view(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
