from collections import Counter

import pytest

import corpus_pipeline
from casecast.llm.tables import load
from casecast.sources.files import materialize
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def test_each_stage_produces_expected_output(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    benchmark_text = load(spark, data_dir, "benchmark").first().text
    # Synthetic data: a toxic text, two duplicates, a benchmark-contaminated text, and edge cases.
    rows = [(n, generate_text(n, 300), "ab"[n % 2]) for n in range(40)]
    rows += [
        (50, "You stupid, worthless idiot."),
        (51, generate_text(1, 300)),
        (52, generate_text(2, 302)),
        (53, f"{generate_text(53, 900)} {benchmark_text}"),
    ]
    rows += [
        (60, None, None),
        (61, "", "a"),
        (None, generate_text(62, 50_000), None),
        rows[3],
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(rows), "score", "class_id", "containment", "taken"
    )
    input_columns = documents_df.columns
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == input_columns
        documents_df = materialize(stage(spark, documents_df, data_dir), name)
        stage_outputs.append(documents_df.collect())

    id_counts = [
        Counter(row[0] for row in stage_rows) for stage_rows in (rows, *stage_outputs)
    ]
    assert [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ] == [[50], [3, 51, 52], [53]]
    word_counts = Counter()
    for row in stage_outputs[-1]:
        word_counts[row.source] += len(words_of(row.text))
        assert row.n_chars == len(row.text)
    assert word_counts == {"a": 18_000, "b": 18_000, None: 26_000}
    assert id_counts[-1] == id_counts[-2] and len(
        {(row.shard, row.slot) for row in stage_outputs[-1]}
    ) == len(stage_outputs[-1])


def test_full_run_populates_all_shards(spark, sample_dir):
    assert {
        row.shard for row in corpus_pipeline.run(spark, sample_dir).collect()
    } == set(range(16))


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_dir, at, monkeypatch
):
    calls = []

    def keep_odd_ids(spark, docs, sf_dir):
        calls.append("odd")
        return docs.filter("doc_id % 2 = 1")

    def fail_once(spark, docs, sf_dir):
        calls.append("fragile")
        return (
            docs.filter("raise_error('disk full') IS NULL")
            if calls.count("fragile") == 1
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("odd", keep_odd_ids), ("fragile", fail_once)]
    )
    with pytest.raises(Exception, match="disk full"):
        corpus_pipeline.resume(spark, sample_dir, at("work"))
    expected = load(spark, sample_dir, "documents").filter("doc_id % 2 = 1").collect()
    for _ in range(2):
        assert Counter(
            corpus_pipeline.resume(spark, sample_dir, at("work")).collect()
        ) == Counter(expected)
    assert calls == ["odd", "fragile", "fragile"]

    corpus_pipeline.resume(spark, sample_dir.replace("sf0.001", "sf0.01"), at("work"))
    assert calls[3:] == ["odd", "fragile"]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, sample_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents_df([]), sample_dir
        ).collect()
        == []
    )
