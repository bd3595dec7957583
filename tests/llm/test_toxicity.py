"""Toxicity classifier tests, using made-up words in place of real insults."""

import pytest
from pyspark.sql import functions as F

from casecast.llm import toxicity
from casecast.llm.queries import toxicity_scores
from casecast.llm.tables import load
from tests.building import make_df
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELS = "doc_id bigint, toxic int"
INSULTS = ["zorkish", "zorkling", "grumbo"]


def _generate_text(doc_id: int) -> str:
    sentences = [generate_text(100 * doc_id + i, 8) for i in range(2 + doc_id % 9)]
    if doc_id % 5 == 0:
        sentences[1] += f" {INSULTS[doc_id % 3]}"
    return ". ".join(sentences)


@pytest.fixture(scope="module")
def model():
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (400, 1),
    ]
    documents_df = make_documents_df(
        [
            *((n, _generate_text(n)) for n in range(400)),
            (400, None),
            (None, "x"),
            (5, _generate_text(5)),
        ]
    )
    return toxicity.train(
        with_conflicting_columns(documents_df, "toxic"), make_df(labels, LABELS)
    )


def test_query_accuracy_on_holdout_set(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    holdout_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(load(spark, data_dir, "labels"), "doc_id")
    )
    accuracy_by_label = dict(
        holdout_df.groupBy("toxic")
        .agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")))
        .collect()
    )
    assert accuracy_by_label[0] > 0.98 and accuracy_by_label[1] > 0.9


def test_classifies_unseen_documents(model):
    scored_df = toxicity.score_toxicity(
        make_documents_df((n, _generate_text(n)) for n in range(1000, 1100)), model
    )
    assert {row.doc_id for row in scored_df.collect() if row.score >= 0.5} == set(
        range(1000, 1100, 5)
    )


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(model):
    texts = [
        "Ça 😀 İ va. Tu ZORKISH ba! Fo gu\ngrumbo 3.5 ha",
        "Ça 😀 İ va.",
        "Tu ZORKISH ba!",
        "Fo gu",
        "grumbo 3.5 ha",
    ]
    rows_by_id = collect_by_id(
        toxicity.score_toxicity(make_documents_df(enumerate(texts)), model)
    )
    assert [texts[0][start:end] for start, end, _ in rows_by_id[0].sentences] == [
        texts[2],
        texts[4],
    ]
    benign_probs = [1 - rows_by_id[n].score for n in range(5)]
    assert benign_probs[0] == pytest.approx(
        benign_probs[1] * benign_probs[2] * benign_probs[3] * benign_probs[4]
    )


def test_scoring_and_filtering_handle_edge_cases(model):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?! …"),
        (None, "grumbo"),
        (None, "grumbo"),
        (4, long_text),
        (5, f"{long_text} grumbo"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(rows), "score", "_assessment"
    )
    scored_rows = toxicity.score_toxicity(documents_df, model).drop("text").collect()
    assert [
        (row.score, row.sentences) for row in scored_rows if row.doc_id in (1, 2, 3)
    ] == [(0, [])] * 3
    assert {row["_assessment"] for row in scored_rows} == {"own"}
    filtered_df = toxicity.drop_toxic(documents_df, model)
    assert (filtered_df.columns, sorted(collect_by_id(filtered_df.drop("text")))) == (
        documents_df.columns,
        [1, 2, 3, 4],
    )


def test_document_length_causes_no_false_positives_or_negatives(model):
    benign_text = "Fo gu ha. " * 300_000
    documents_df = make_documents_df(
        [(1, benign_text), (2, f"{benign_text}Tu grumbo!")]
    )
    rows_by_id = collect_by_id(
        toxicity.score_toxicity(
            documents_df, model._replace(bias=toxicity.INITIAL_BIAS)
        ).drop("text")
    )
    assert (rows_by_id[1].score, rows_by_id[1].sentences) == (
        pytest.approx(toxicity.TOXIC_SENTENCE_THRESHOLD),
        [],
    )
    assert rows_by_id[2].score > 0.9 and [
        sentence.start for sentence in rows_by_id[2].sentences
    ] == [len(benign_text)]


def test_training_and_scoring_handle_empty_input():
    untrained_model = toxicity.train(make_documents_df([]), make_df([], LABELS))
    assert (
        toxicity.score_toxicity(make_documents_df([(1, "grumbo")]), untrained_model)
        .first()
        .score
        < 0.01
    )
    assert (
        toxicity.score_toxicity(make_documents_df([]), untrained_model).collect() == []
    )
