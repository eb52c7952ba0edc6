"""Test each stage of the corpus pipeline on documents with injected defects."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.llm.test_tokens import BYTES, unpack_ids, load_reference_encoder
from txnrisk.llm.packing import read_sequences
from txnrisk.llm.scratch import stored
from txnrisk.sources import files
from txnrisk.sources.tables import create_small_dataframe

PASSAGE = prose(5000, 55)
CLEAN_ROWS = [(n, prose(n, 150), "en", f"source{n % 3}") for n in range(100)]
INJECTED_ROWS = [
    # Synthetic low-quality documents.
    (100, "buy now " * 80, "en", "source0"),
    (101, " ".join(f"{word}$$$" for word in prose(101, 80).split()), "en", "source0"),
    (102, CLEAN_ROWS[0][1], "en", "source1"),
    (103, f"{CLEAN_ROWS[1][1]} and so on", None, None),
    (104, f"{prose(104, 100)} {PASSAGE} {prose(-1040, 100)}", "en", "source2"),
    (105, f"{PASSAGE} {prose(105, 100)}", "en", "source2"),
]


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("pipeline")
    labels = [*((n, 1) for n in range(100)), (100, 0), (101, 0)]
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def run_stages(spark, rows, data_dir) -> list[list]:
    docs, results = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir))
        results.append(docs)
    assert all(
        result.dtypes == documents(spark, []).dtypes[:5] for result in results[:-1]
    )
    return [result.collect() for result in results]


def test_each_stage_removes_only_its_targeted_defects(spark, labels_dir):
    # One text exceeds the slice size used by the stages' tasks.
    rows = CLEAN_ROWS + INJECTED_ROWS + make_edge_case_rows(long_words=190_000)
    filtered, deduplicated, cleaned, mixed, segments = run_stages(
        spark, rows, labels_dir
    )

    def count_ids(result) -> Counter:
        return Counter(row[0] for row in result)

    assert count_ids(rows) - count_ids(filtered) == Counter(
        [100, 101, 9001, 9002, 9003, 9004, 9005, None]
    )
    assert count_ids(filtered) - count_ids(deduplicated) == Counter([102, 103, 9008])
    changed = set(cleaned) - set(deduplicated)
    assert count_ids(cleaned) == count_ids(deduplicated) and count_ids(
        changed
    ) == Counter([104, 105])
    assert all(
        PASSAGE[:60] not in row.text and row.n_chars == len(row.text) for row in changed
    )
    assert set(mixed) < set(cleaned) and max(Counter(mixed).values()) in (2, 3)
    assert count_ids(
        segment for segment in segments if segment.start == 0
    ) == count_ids(mixed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(spark, labels_dir, name, stage):
    assert (
        stage(spark, documents(spark, make_edge_case_rows(300)), labels_dir).count() > 0
    )
    assert stage(spark, documents(spark, []), labels_dir).count() == 0


def test_sequences_are_read_back_in_mix_order(spark, many_partitions, tmp_path):
    mix = corpus_pipeline.mix_to_weights(spark, documents(spark, CLEAN_ROWS), "")
    mix_order = [row.doc_id for row in mix.collect()]
    encode = load_reference_encoder(BYTES)
    materialized = stored(mix)
    corpus_pipeline.pack_sequences(spark, materialized, "", str(tmp_path / "sequences"))

    doc_ids_by_file = {}
    for sequence in read_sequences(spark, str(tmp_path / "sequences")).collect():
        for segment in sequence.segments:
            token_ids = unpack_ids(sequence.ids)[segment.offset :][: segment.length]
            assert token_ids == [*encode(CLEAN_ROWS[segment.doc_id][1]), 0]
            doc_ids_by_file.setdefault(sequence.position >> 32, []).append(
                segment.doc_id
            )
    assert len(doc_ids_by_file) == len(materialized.inputFiles()) > 4
    for doc_ids in doc_ids_by_file.values():
        expected_ids = mix_order[: len(doc_ids)]
        mix_order = mix_order[len(doc_ids) :]
        assert (
            sorted(doc_ids) == sorted(expected_ids) and expected_ids[0] in doc_ids[:3]
        )
    assert not mix_order


def test_pipeline_writes_packed_sequences_that_persist_after_exit(
    spark, data_root, tmp_path, monkeypatch
):
    cleanup_paths = []
    output_dir = str(tmp_path / "sequences")
    monkeypatch.setattr(
        files, "discard_on_exit", lambda _, path: cleanup_paths.append(path)
    )
    segments = corpus_pipeline.run(spark, str(data_root / "sf0.001"), output_dir)
    token_counts = dict(segments.groupBy("sequence_id").sum("length").collect())
    assert max(token_counts.values()) == 1024 and sum(
        token_counts.values()
    ) > 0.9 * 1024 * len(token_counts)
    assert (
        dict(read_sequences(spark, output_dir)["sequence_id", "n_tokens"].collect())
        == token_counts
    )
    assert (
        segments.first().folder == output_dir
        and cleanup_paths
        and output_dir not in cleanup_paths
    )
