"""Test source mixing: per-source targets, the slot schedule and per-document sampling."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, batched, cycle

import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    prose,
    split_words,
)
from txnrisk.llm import queries
from txnrisk.llm.mixing import (
    compute_capped_targets,
    build_golden_ratio_schedule,
    mix_sources,
)
from txnrisk.sources.tables import read_table


def spark_hash(*values: bytes) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state


def reference_targets(sizes: dict) -> dict:
    weights, capped = dict(zip(sizes, cycle([5, 2, 1]))), {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        over_cap = {
            n: 3 * sizes[n] for n in uncapped if uncapped[n] * per_weight > 3 * sizes[n]
        }
        if not over_cap:
            return {
                name: capped.get(name, weights[name] * per_weight) for name in sizes
            }
        capped |= over_cap


def reference_mix(rows: list[tuple], block_words: int) -> dict[int, list[tuple]]:
    """Map each slot to one (doc_id, epoch) pair per word, given (doc_id, text, source) rows."""

    def shuffle_key(row: tuple, epoch: int) -> int:
        row_hash = spark_hash(row[0].to_bytes(8, "little"), row[1].encode()).to_bytes(
            8, "little"
        )
        return (
            spark_hash(row_hash, *(n.to_bytes(4, "little") for n in (epoch, 42)))
            ^ 1 << 63
        )

    sources = sorted({row[2] for row in rows}, key=lambda name: (name is None, name))
    rows_by_source = {name: [row for row in rows if row[2] == name] for name in sources}
    targets = reference_targets(
        {n: sum(len(split_words(row[1])) for row in rows_by_source[n]) for n in sources}
    )
    blocks = {}
    for name, target in targets.items():
        words = [
            (doc_id, epoch)
            for epoch in range(3)
            for doc_id, text, _ in sorted(
                rows_by_source[name], key=lambda row: shuffle_key(row, epoch)
            )
            for _ in split_words(text)
        ]
        blocks[name] = batched(words[: round(target)], block_words)
    total = sum(targets.values())
    boundaries = list(accumulate(targets.values()))
    points = (n * (5**0.5 - 1) / 2 % 1 for n in range(1, -(-total // block_words) + 1))
    slots = [
        next(blocks[sources[bisect_right(boundaries, point * total)]], ())
        for point in points
    ]
    return dict(
        enumerate(slots + [block for name in sources for block in blocks[name]])
    )


def test_excess_from_capped_source_is_redistributed():
    assert compute_capped_targets([10, 500, 290], [5, 2, 1], 3) == pytest.approx(
        [30, 770 * 2 / 3, 770 / 3]
    )
    assert compute_capped_targets([10, 100, 690], [5, 2, 1], 3) == [30, 300, 470]
    assert compute_capped_targets([0, 8, 8], [1, 0, 1], 3) == [0, 0, 16]


def test_every_schedule_prefix_is_proportional_to_targets(spark, many_partitions):
    targets = [5000.0, 0.0, 2000.0, 1000.0]
    block_counts = Counter()
    for n_slots, row in enumerate(
        build_golden_ratio_schedule(spark, targets, 2).orderBy("slot").collect(), 1
    ):
        assert (row.slot, row.block_no) == (n_slots - 1, block_counts[row.source_no])
        block_counts[row.source_no] += 1
        assert all(
            abs(block_counts[s] - n_slots * target / 8000) < 4
            for s, target in enumerate(targets)
        )
    assert block_counts.total() == 4000


@pytest.fixture(scope="module")
def rows():
    sources = ["big"] * 12 + ["Z", "é", "😀", "\uffff", "mid", "mid"]
    regular_rows = [
        (n, prose(n, 100 + n % 300), "en", sources[n % 18]) for n in range(700)
    ]
    return [*regular_rows, (700, "just three words", "en", "A"), *make_edge_case_rows()]


def test_slots_are_filled_from_shuffled_epochs_of_one_source(
    spark, rows, many_partitions
):
    mix = mix_sources(
        documents(spark, rows), (5, 2, 1), carry=("doc_id", "source", "size")
    )
    docs_by_key = {row.row_key: row for row in mix.documents.collect()}
    assert in_order(
        (row.document.doc_id, row.size) for row in docs_by_key.values()
    ) == in_order((row[0], len(split_words(row[1]))) for row in rows)
    sizes = Counter()
    sampled_words = Counter()
    targets = {}
    for row in docs_by_key.values():
        sizes[row.document.source] += row.size
        sampled_words[row.document.source] += row.taken
        targets[row.document.source] = row.target
        assert row.taken <= 3 * row.size
    sources = ["A", "Z", "big", "mid", "é", "\uffff", "😀", None]
    expected = compute_capped_targets(
        [sizes[name] for name in sources], [5, 2, 1, 5, 2, 1, 5, 2], 3
    )
    assert [targets[name] for name in sources] == expected
    assert [sampled_words[name] for name in sources] == [
        round(target) for target in expected
    ]

    slot_sizes = Counter()
    words_read = Counter()
    epoch_orders = defaultdict(list)
    for segment in mix.schedule.orderBy("slot", "offset").collect():
        source = docs_by_key[segment.row_key].document.source
        assert (segment.offset, segment.start) == (
            slot_sizes[segment.slot, source],
            words_read[segment.row_key, segment.epoch],
        )
        slot_sizes[segment.slot, source] += segment.length
        words_read[segment.row_key, segment.epoch] += segment.length
        if not segment.start:
            epoch_orders[source, segment.epoch].append(segment.row_key)
    assert sum(n_words != mix.block_words for n_words in slot_sizes.values()) <= len(
        sources
    )
    assert all(
        row.taken == sum(words_read[key, epoch] for epoch in range(3))
        for key, row in docs_by_key.items()
    )
    assert epoch_orders["😀", 0] != epoch_orders["😀", 1] and sorted(
        epoch_orders["😀", 0]
    ) == sorted(epoch_orders["😀", 1])


def test_sources_smaller_than_a_block_reach_their_target(spark):
    large_rows = [(n, "word " * 10_000, "en", "large") for n in range(40)]
    tiny_rows = [(100 + n, "word", "en", f"tiny{n}") for n in range(60)]
    mix = mix_sources(documents(spark, large_rows + tiny_rows), (1,))
    sampled_words = dict(mix.documents.select("document.doc_id", "taken").collect())
    assert mix.block_words == 1024
    assert [sampled_words[doc_id] for doc_id, *_ in tiny_rows] == [3] * 60
    assert sum(sampled_words.values()) == 400_060
    starts_per_slot = mix.schedule.filter("offset = 0").groupBy("slot").count()
    assert starts_per_slot.filter("count > 1").isEmpty()


def test_mix_is_deterministic_across_partition_counts(spark, rows):
    def collect_sampled_counts(partitions: int) -> list[tuple]:
        mix = mix_sources(
            documents(spark, rows, partitions), {"big": 1, "Z": 3, None: 1}
        )
        return in_order(
            mix.documents.select("document.doc_id", "size", "taken").collect()
        )

    assert collect_sampled_counts(1) == collect_sampled_counts(5)


def test_whole_documents_appear_once_per_epoch(spark):
    rows = [
        (1, prose(1, 10), "en", "a"),
        (2, prose(2, 90), "en", "b"),
        (3, None, "en", "a"),
    ]
    mix = mix_sources(documents(spark, rows), {"a": 1, "b": 1})
    assert in_order(mix.whole_documents().collect()) == [(1,), (1,), (1,), (2,)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_returns_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), (5, 2, 1))
    assert mix.schedule.count() == 0
    assert [(row.target, row.taken) for row in mix.documents.collect()] == [
        (0, 0)
    ] * len(rows)


def test_query_meets_rounded_target_for_every_source(spark, corpus_dir):
    by_source = queries.source_mix(spark, corpus_dir).groupBy("source_size", "target")
    for source_size, target, size, sampled_words in by_source.sum(
        "size", "taken"
    ).collect():
        assert size == source_size and sampled_words == round(target)


def test_query_matches_word_level_reference_mix(spark, corpus_dir):
    rows = read_table(spark, corpus_dir, "documents")[
        "doc_id", "text", "source"
    ].collect()
    sampled_words, first_positions = Counter(), {}
    for slot, words in reference_mix(rows, 1024).items():
        for offset, (doc_id, _) in enumerate(words):
            sampled_words[doc_id] += 1
            first_positions.setdefault(doc_id, (slot, offset))
    actual = queries.source_mix(spark, corpus_dir)[
        "doc_id", "taken", "first_slot", "first_offset"
    ]
    expected = [
        (doc_id, sampled_words[doc_id], *first_positions.get(doc_id, (None, None)))
        for doc_id, *_ in rows
    ]
    assert in_order(actual.collect()) == in_order(expected)


@pytest.mark.parametrize("block_words", [50, 5000])
def test_whole_documents_are_returned_in_mix_order(
    spark, rows, many_partitions, block_words
):
    sizes = {doc_id: len(split_words(text)) for doc_id, text, *_ in rows[:701]}
    slots = reference_mix(
        [(n, text, source) for n, text, _, source in rows[:701]], block_words
    )
    sampled_words = Counter(
        doc_epoch for words in slots.values() for doc_epoch in words
    )
    expected = [
        doc_id
        for (doc_id, _), words in sampled_words.items()
        if 2 * words >= sizes[doc_id]
    ]
    mix = mix_sources(documents(spark, rows[:701]), (5, 2, 1), block_words=block_words)
    assert [doc_id for doc_id, in mix.whole_documents().collect()] == expected
