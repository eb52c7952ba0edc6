"""Exact substring deduplication: find and remove every span that is repeated in a corpus.

A window is any ``min_bytes`` consecutive bytes of a text. Its anchor (minimizer) is the substring
of a fixed, shorter length with the lowest hash, so equal windows have equal anchors. Adjacent
windows usually share an anchor and are combined into one segment. Only segments whose anchor occurs
more than once are shuffled, and each anchor's suffixes are sorted in one task (``suffix_sort``).

Identical segments are counted and deduplicated first. Segments whose anchor is still skewed are
split again using longer anchors, and finally whole windows, where each anchor has one distinct
segment. This bounds the group size in every task, regardless of how frequent a passage is.

The full corpus is shuffled twice: to deduplicate texts, and to join the spans back to the rows. In
between, the distinct texts stay bucketed and segment offsets are shuffled to their buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    slice_by_bytes,
    flatten_binary_column,
    find_run_boundaries,
    rebatch_by_key,
)
from txnrisk.llm.scratch import Scratch, stored
from txnrisk.llm.suffix_sort import find_repeated_ranges
from txnrisk.llm.text import digest, let, utf8

_SLICE_BYTES = 1 << 17
_CHUNK_WINDOWS = 1 << 16
_POSITION_BITS = 24
_LONG_ANCHOR_CHOICES = 16
# A hash collision only puts anchors in the same sort group, so any odd base modulo 2 ** 64 works.
_ANCHOR_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_runs(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return the anchor hash, byte range and anchor offset per run of windows sharing an anchor."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_len = _SLICE_BYTES + _CHUNK_WINDOWS + window
        base = _ANCHOR_BASE
        powers = _powers(base, max_len)
        inverses = _powers(pow(base, -1, 1 << 64), max_len)
        inverses *= np.uint64(pow(base, 2, 1 << 64))
        positions = np.arange(max_len, dtype=np.uint64)
        pos_mask = np.uint64(2**_POSITION_BITS - 1)
        for batch in slice_by_bytes(batches, _SLICE_BYTES):
            data, offsets = flatten_binary_column(batch["text"])
            prefix_hashes = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(data * powers[: len(data)], out=prefix_hashes[1:])
            hashes = prefix_hashes[anchor_bytes:] - prefix_hashes[:-anchor_bytes]
            hashes *= inverses[: len(hashes)]
            # Pack the position into the low bits so that ties resolve to the leftmost hash.
            packed = (hashes & ~pos_mask) | positions[: len(hashes)]
            minima = _sliding_minimum(packed, window - anchor_bytes + 1)

            # Also split runs where windows start or stop crossing a text boundary.
            bounds = np.unique(
                np.r_[
                    find_run_boundaries(minima), offsets[:-1], offsets[1:] - window + 1
                ]
            )
            text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
            valid = bounds[:-1] + window <= offsets[text_idx + 1]
            start = bounds[:-1][valid]
            end = bounds[1:][valid] + window - 1
            text_idx = text_idx[valid]
            anchor_pos = (minima[start] & pos_mask).astype(np.int64)
            yield pa.record_batch(
                {
                    "owner": batch["key"].take(text_idx),
                    "anchor": hashes[anchor_pos].view(np.int64),
                    "start": (start - offsets[text_idx]).astype(np.int32),
                    "length": (end - start).astype(np.int32),
                    "lead": (anchor_pos - start).astype(np.int32),
                }
            )

    schema = "owner binary, anchor long, start int, length int, lead int"
    return texts.select("key", "text").mapInArrow(find_runs, schema)


def _find_spans_by_suffix_sort(segments: DataFrame, window: int) -> DataFrame:
    """Return the span that each unique segment shares with other segments of the same anchor.

    Segments with exact duplicates are repeated in full and are included only for comparison.
    """

    def find_shared_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            groups = batch["anchor"].to_numpy()
            sizes = np.diff(find_run_boundaries(groups))
            rows = np.flatnonzero(np.repeat(sizes > 1, sizes))
            if len(rows):
                data, offsets = flatten_binary_column(batch["text"])
                starts, ends = offsets[rows], offsets[rows + 1]
                anchors = starts + batch["lead"].to_numpy()[rows]
                first, end = find_repeated_ranges(
                    data, starts, ends, anchors, groups[rows], window
                )
                spans = {"key": batch["key"].take(rows), "first": first, "end": end}
                yield pa.record_batch(spans).filter(end > 0)

    keyed = segments.selectExpr(
        "if(count = 1, key, NULL) AS key", "anchor", "lead", "text"
    )
    ordered = keyed.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(
        find_shared_spans, "key binary, first long, end long"
    ).filter("key IS NOT NULL")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans for each ``key``."""
    by_start = Window.partitionBy("key").orderBy("first", "end")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = F.coalesce(F.col("first") > prev_max_end, F.lit(True)).cast("int")
    numbered = spans.withColumn("opens", is_new_run).withColumn(
        "run", F.sum("opens").over(by_start)
    )
    bounds = F.min("first").alias("first"), F.max("end").alias("end")
    return numbered.groupBy("key", "run").agg(*bounds).drop("run")


def _get_exact_duplicate_spans(distinct: DataFrame) -> DataFrame:
    """Return a full-length span for each text that occurs more than once."""
    return distinct.filter("count > 1").selectExpr(
        "key", "0L AS first", "length(text) AS end"
    )


def _map_spans_to_source(offsets: DataFrame, segment_spans: DataFrame) -> DataFrame:
    """Convert segment-relative spans to offsets in their source texts and merge them."""
    spans = offsets.join(segment_spans, "key")
    return _merge_spans(
        spans.selectExpr("owner AS key", "start + first AS first", "start + end AS end")
    )


@dataclass(frozen=True)
class _SpanFinder:
    window: int
    crowd: int
    scratch: Scratch

    def cut(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Extract the segments whose anchor occurs more than once across the distinct texts."""
        runs = self.scratch.keep(_find_anchor_runs(texts, self.window, anchor_bytes))
        is_skewed = (F.col("count") > self.crowd) & F.lit(anchor_bytes < self.window)
        # Materialize first: AQE cannot split a skewed join that directly follows an aggregation.
        shared_anchors = self.scratch.keep(
            runs.groupBy("anchor").count().filter("count > 1")
        )
        run_struct = F.struct("anchor", "start", "length", "lead", "crowded")
        runs_by_text = (
            runs.join(
                shared_anchors.select("anchor", is_skewed.alias("crowded")), "anchor"
            )
            .groupBy("owner")
            .agg(F.collect_list(run_struct).alias("cuts"))
        )
        segments = (
            texts.selectExpr("key AS owner", "text")
            .join(runs_by_text, "owner")
            .selectExpr("owner", "text", "inline(sort_array(cuts))")
        )
        segments = segments.withColumn(
            "text", F.substring("text", F.col("start") + 1, "length")
        )
        return self.scratch.keep(
            segments.withColumn("key", digest(F.col("text"))).drop("length")
        )

    def spans(self, segments: DataFrame, anchor_sizes: Sequence[int]) -> DataFrame:
        """Return the repeated spans of the source texts. No window may belong to two segments."""
        counts = segments.groupBy("key", "anchor", "lead", "crowded", "text").count()
        distinct = self.scratch.keep(counts)
        repeats = _get_exact_duplicate_spans(distinct)
        n_skewed, n_unskewed = distinct.agg(
            F.count_if("crowded"), F.count_if(~F.col("crowded"))
        ).first()
        if n_unskewed:
            repeats = repeats.union(
                _find_spans_by_suffix_sort(distinct.filter("NOT crowded"), self.window)
            )
        if n_skewed:
            subsegments = self.cut(distinct.filter("crowded"), anchor_sizes[0])
            repeats = repeats.union(self.spans(subsegments, anchor_sizes[1:]))
        return self.scratch.keep(
            _map_spans_to_source(segments.select("owner", "start", "key"), repeats)
        )


def _split_into_chunks(texts: DataFrame, window: int, max_window: int) -> DataFrame:
    """Split the range ``first`` to ``end`` of each text into overlapping chunks of bounded length.

    Each window starts within the first ``_CHUNK_WINDOWS`` bytes of exactly one chunk. That chunk
    extends far enough to hold a window of ``max_window`` bytes from the same position.
    """
    exploded = texts.filter(f"end - first >= {window}").withColumn(
        "start", F.expr(f"explode(sequence(first, end - {window}, {_CHUNK_WINDOWS}))")
    )
    length = F.least(
        F.col("end") - F.col("start"), F.lit(_CHUNK_WINDOWS + max_window - 1)
    )
    chunk = F.substring("text", F.col("start") + 1, length)
    owner = F.col("key").alias("owner")
    return exploded.select(
        owner, "start", "count", chunk.alias("text"), digest(chunk).alias("key")
    )


def _find_repeated_runs(
    texts: DataFrame, windows: Sequence[int], skew_threshold: int, scratch: Scratch
) -> list[DataFrame]:
    """Return one DataFrame of repeated spans per window size. ``windows`` must be ascending.

    Each row of ``texts`` represents ``count`` copies and is searched from ``first`` to ``end``.
    """
    window, *larger_windows = windows
    chunks = _split_into_chunks(texts, window, windows[-1])
    counts = chunks.groupBy("key").agg(
        F.sum("count").alias("count"), F.first("text").alias("text")
    )
    distinct = scratch.keep_bucketed(counts, "key")

    chunk_bytes = _CHUNK_WINDOWS + window - 1
    trimmed = distinct.withColumn("text", F.substring("text", 1, chunk_bytes))
    long_anchor = max(window // 2, window - _LONG_ANCHOR_CHOICES + 1)
    anchor_bytes, *anchor_sizes = sorted({window // 2, long_anchor, window})
    with Scratch(texts.sparkSession) as search_scratch:
        finder = _SpanFinder(window, skew_threshold, search_scratch)
        shared_spans = finder.spans(finder.cut(trimmed, anchor_bytes), anchor_sizes)
        runs = scratch.keep(
            _merge_spans(_get_exact_duplicate_spans(trimmed).union(shared_spans))
        )

    chunk_spans = [runs]
    if larger_windows:
        # A run that includes a chunk's last window may continue into the next chunk.
        end = F.expr(f"if(end = {chunk_bytes}, length(text), end)")
        candidates = distinct.join(runs.hint("merge"), "key").withColumn("end", end)
        chunk_spans += _find_repeated_runs(
            candidates, larger_windows, skew_threshold, scratch
        )
    offsets = scratch.keep(chunks.select("owner", "start", "key").distinct())
    return [scratch.keep(_map_spans_to_source(offsets, spans)) for spans in chunk_spans]


def _find_spans_by_text(
    texts: DataFrame, windows: Mapping[str, int], skew_threshold: int
) -> DataFrame:
    """Return one row per text ``key`` with repeats, with a span column per named window size."""
    if min(windows.values()) < 2:
        raise ValueError("A repeat must have at least 2 bytes")
    with Scratch(texts.sparkSession) as scratch:
        run_dfs = _find_repeated_runs(
            texts, list(windows.values()), skew_threshold, scratch
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("first", "end")))
        # These tables grow with the corpus, so they are never broadcast.
        spans, *longer_spans = (
            runs.groupBy("key").agg(sorted_spans.alias(name))
            for name, runs in zip(windows, run_dfs)
        )
        for other in longer_spans:
            spans = spans.join(other.hint("merge"), "key", "left")
        return stored(spans).hint("merge")


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    skew_threshold: int = 1000,
    short_bytes: int | None = None,
) -> DataFrame:
    """Add ``spans``: the maximal byte ranges covered by repeated substrings of ``min_bytes``.

    Each span is a struct of ``first`` and ``end`` offsets into the UTF-8 bytes of ``text``. A
    substring is repeated if it also starts at any other position in any text, overlaps included.
    All occurrences are covered, including the first. ``skew_threshold`` is the maximum number of
    segments sorted as one group and does not affect the result. If ``short_bytes`` is set,
    ``short_spans`` is added for that smaller length. Every longer repeat lies within those spans,
    so only they are searched again.

    Null, empty and short texts have no spans, and long texts are searched in overlapping chunks.
    Duplicate rows count as repeats of each other and are all returned. ``doc_id`` is not used,
    existing columns with the output names are replaced, and empty input gives an empty result.
    """
    if short_bytes and short_bytes > min_bytes:
        raise ValueError("short_bytes must not exceed min_bytes")
    texts = docs.select(digest(utf8()).alias("key"), utf8().alias("text"))
    full_texts = texts.selectExpr(
        "*", "1 AS count", "0 AS first", "length(text) AS end"
    )
    short_window = {"short_spans": short_bytes} if short_bytes else {}
    spans = _find_spans_by_text(
        full_texts, short_window | {"spans": min_bytes}, skew_threshold
    )
    span_columns = spans.drop("key").columns
    rows = docs.drop(*span_columns).select(
        F.struct("*").alias("row"), digest(utf8()).alias("key")
    )
    joined = rows.join(spans, "key", "left")
    return joined.select(
        "row.*", *(F.nvl(name, F.array()).alias(name) for name in span_columns)
    )


def count_covered_bytes(spans_col: str = "spans") -> Column:
    """Return the total number of bytes covered by the spans in ``spans_col``."""
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.first
    )


def parts_outside_spans(spans_col: str = "spans") -> Column:
    """Return the parts of ``text`` outside its spans as an array of binary values."""
    starts = F.concat(F.array(F.lit(0)), F.col(spans_col)["end"])

    def extract_parts(data: Column) -> Column:
        ends = F.concat(F.col(spans_col)["first"], F.array(F.length(data)))
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )

    return let(utf8(), extract_parts)


def bytes_outside_spans() -> Column:
    """Return the bytes of ``text`` outside its ``spans``. Multi-byte characters may be split."""
    return F.concat_ws("", parts_outside_spans().cast("array<string>")).cast("binary")


def text_outside_spans(spans_col: str = "spans") -> Column:
    """Return ``text`` without its spans or any characters split by a span boundary."""

    def strip_partial_chars(part: Column) -> Column:
        raw = part.cast("string")
        stripped = F.regexp_replace(
            F.make_valid_utf8(raw), r"\A\uFFFD{1,3}|\uFFFD\z", ""
        )
        return F.when(F.is_valid_utf8(raw), raw).otherwise(stripped)

    remaining = F.concat_ws(
        "", F.transform(parts_outside_spans(spans_col), strip_partial_chars)
    )
    return F.when(F.size(spans_col) == 0, F.col("text")).otherwise(remaining)
