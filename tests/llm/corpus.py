"""Helpers for building small document DataFrames. All text is synthetic test data."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.tables import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "size",
    "start",
    "first",
    "node",
    "block",
    "spans",
    "kept",
    "n_words",
    "features",
    "label",
    "rule",
    "verdict",
    "stratum",
    "rung",
    "target",
    "prompt",
    "score",
)
_SYLLABLES = (
    "ka",
    "lo",
    "mé",
    "ni",
    "ru",
    "st",
    "ta",
    "vo",
    "ßi",
    "ze",
    "po",
    "du",
    "an",
    "el",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int) -> str:
    """Generate deterministic synthetic text with punctuation and line breaks."""
    rng = random.Random(seed)
    return (
        "".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
            for _ in range(n_words)
        )
        .strip()
        .capitalize()
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def make_edge_case_rows(long_words: int = 3000) -> list[tuple]:
    """Return (doc_id, text) rows with nulls, empty and long texts, and duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (9004, "One"),
        (9005, "ONE"),
        (
            9006,
            "É \u00a0 x\u2003 y  \r\n\x0bz 😀 e\u0301 \u0301a ΟΔΟΣ <|endoftext|> it's  ",
        ),
        (9007, prose(9007, long_words)),
        (9008, prose(9008, 90)),
        (9008, prose(9008, 90)),
        (9008, prose(9009, 40)),
        (None, prose(9010, 30)),
        (None, None),
        (-5, prose(9011, 20)),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, lang[, source]]) plus columns to test name collisions."""
    padded_rows = [(*(*row, None, None)[:4], len(row[1] or "")) for row in rows]
    df = create_small_dataframe(spark, padded_rows, SCHEMA).repartition(partitions)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def in_order(rows) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value or 0) for value in row]
    )
