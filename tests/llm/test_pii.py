"""All addresses, numbers and secrets in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from casecast.llm import boosting
from casecast.llm.pii import redact, train_detector
from casecast.llm.pii_candidates import CONTEXT_CHARS, find_candidates
from casecast.llm.pii_examples import generate_examples
from casecast.llm.queries import pii_spans
from casecast.llm.tables import load
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    uses_python_workers,
    with_conflicting_columns,
)


def _digits(span: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", span)]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda span: 14 <= len(_digits(span)) <= 19 and _passes_luhn(_digits(span)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span: 10 <= len(_digits(span)) <= 15),
}


def _find_rule_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_examples(spark))


def test_pii_spans_query_matches_reference_rules(spark, sample_dir):
    result_df = pii_spans(spark, sample_dir)
    rows_by_id = collect_by_id(result_df)
    for row in load(spark, sample_dir, "documents").collect():
        spans = _find_rule_spans(row.text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            rows_by_id[row.doc_id].base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(rows_by_id[row.doc_id][1:5]) == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert set(serialized_spans) <= set(rows_by_id[row.doc_id].spans.split(","))
        assert ("secret" in rows_by_id[row.doc_id].spans) == (
            'token = "' in row.text.lower()
        )
    assert not uses_python_workers(result_df)


def test_rule_spans_match_reference_regexes_on_random_text(detector):
    rng = random.Random(0)
    fragments = [
        "a@b.cd",
        "@",
        ".",
        "-",
        "_",
        "+1",
        " ",
        "(",
        "😀",
        "\n",
        "007",
        "255.",
        "256.",
        "1.2.3.",
        "4111 ",
        "1111",
    ]
    fragments += ["4111111111111111", "+49 30 1234567"]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(1500)]
    for row in redact(make_documents_df(enumerate(texts)), detector).collect():
        assert [span[:3] for span in row.spans if span.by_rule] == _find_rule_spans(
            row.text
        ), row.text


def test_detector_classifies_by_format_and_context(detector):
    expected = {
        "Für 😀 mail jo.doe [at] example [dot] org today": "Für 😀 mail [EMAIL] today",
        "ring (212) 555-0134.": "ring [PHONE].",
        "Phone: 2125550134": "Phone: [PHONE]",
        "Invoice 2125550134": "Invoice 2125550134",
        "two: 4111111111111111 5500005555555559!": "two: [CARD] [CARD]!",
        "plain 4111111111111112 here": "plain 4111111111111112 here",
        "at +1 (212) 555-0134 170.106.47.218 now": "at [PHONE] [IP] now",
        'my token = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"': 'my token = "[SECRET]"',
        "see commit 9c8b45435718dcc700c184a7e303cdc64c6a8f7f": "see commit 9c8b45435718dcc700c184a7e303cdc64c6a8f7f",
        "pay GB82 WEST 1234 5698 7654 32, SSN 219-09-9999": "pay [IBAN], SSN [SSN]",
        "on 2021-03-14 at 12:30:45 for 1 200 000": "on 2021-03-14 at 12:30:45 for 1 200 000",
    }
    redacted = redact(make_documents_df(enumerate(expected)), detector).collect()
    assert {row.text: row.redacted_text for row in redacted} == expected


def test_context_keyword_applies_to_second_number_in_list(detector):
    # The numbers are synthetic.
    expected = {
        "Tel. 2025550123, 2025550124": "Tel. [PHONE], [PHONE]",
        "SSN: 219099998, 219099999": "SSN: [SSN], [SSN]",
        "Invoice 2025550123, 2025550124": "Invoice 2025550123, 2025550124",
    }
    redacted = redact(make_documents_df(enumerate(expected)), detector).collect()
    assert {row.text: row.redacted_text for row in redacted} == expected


def test_context_window_includes_adjacent_matches():
    # Build synthetic texts from randomly chosen fragments.
    rng = random.Random(0)
    fragments = [
        "a@b.cd",
        "+e@f.gh",
        "12",
        ",",
        " ",
        "😀",
        "\n",
        "2025550123",
        "1.2.3.4",
        "é" * 40,
    ]
    texts = ["".join(rng.choices(fragments, k=20)) for _ in range(100)] + [
        "12," * 50,
        "+a@b.c" * 50,
    ]
    candidates = find_candidates(make_documents_df(enumerate(texts))).collect()
    assert {row.document.doc_id for row in candidates} == set(range(len(texts)))
    for row in candidates:
        text = texts[row.document.doc_id]
        assert (row.before, row.after) == (
            text[: row.start][-CONTEXT_CHARS:],
            text[row.end :][:CONTEXT_CHARS],
        )


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples_df = generate_examples(spark, 1500, seed=7).withColumnRenamed(
        "spans", "annotated"
    )
    rows = redact(examples_df, detector).collect()
    annotated = {(row.doc_id, *span) for row in rows for span in row.annotated}
    detected = {(row.doc_id, *span[:3]) for row in rows for span in row.spans}
    assert len(annotated & detected) >= 0.97 * max(len(annotated), len(detected))


def test_redact_handles_edge_cases_and_very_long_tokens(detector):
    long_text = " ".join(
        ["7" * 200_000, "a" * 200_000, "x@y" + ".z" * 50_000, "1." * 50_000]
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.cd"),
        (None, "a@b.cd"),
        (3, long_text),
        (4, "é a@b.cd " * 20_000),
    ]
    redacted = redact(
        with_conflicting_columns(make_documents_df(rows), "spans", "kind", "start"),
        detector,
    ).collect()
    texts = [row.redacted_text for row in redacted if row.doc_id != 3]
    assert sorted(texts) == ["", "", "[EMAIL]", "[EMAIL]", "é [EMAIL] " * 20_000]
    assert [
        sum(span.by_rule for span in row.spans) for row in redacted if row.doc_id == 3
    ] == [1 + 12_500]
    assert {(row.kind, row.start) for row in redacted} == {("own", "own")}
    assert redact(make_documents_df([]), detector).collect() == []


def test_training_without_examples_raises(spark):
    with pytest.raises(ValueError, match="too few"):
        train_detector(generate_examples(spark, 0))


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 3, 20_000)
    labels = rng.random(len(scores)) < boosting.sigmoid(0.5 * scores - 1)
    assert boosting.fit_calibration(scores, labels) == pytest.approx(
        (0.5, -1), abs=0.05
    )
