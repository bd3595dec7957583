"""Finding and redacting personal data: generous patterns propose spans, and boosted trees choose among them.

Emails, IPv4 addresses, card numbers and international phone numbers that pass their strict checks are always
redacted. The trees add what rules miss, such as spelt-out emails, national phone numbers, accounts and secrets.
Scoring and redacting use built-in expressions only.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecast.llm import boosting
from casecast.llm.columns import annotate, bind, document_key, text_or_empty
from casecast.llm.pii_candidates import PII_KINDS, find_candidates, features

# One in this many example texts is kept from the trees, to calibrate them.
CALIBRATION_FOLD = 4


class Detector(NamedTuple):
    """The trees, the line that makes log odds of their sum, and the probability from which each kind is redacted."""

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def train_detector(
    examples: DataFrame, max_candidates: int = 50_000, miss_cost: float = 2.0
) -> Detector:
    """Learn from texts with ``doc_id`` and annotated ``spans``, an array of ``kind``, ``start`` and ``end``.

    A candidate is right if it equals an annotated span. At most ``max_candidates`` are used, chosen by hash. A missed
    span costs ``miss_cost`` times as much as a needless redaction.
    """
    described = features()

    def is_same(span: Column) -> Column:
        return (
            (span.kind == F.col("kind"))
            & (span.start == F.col("start"))
            & (span.end == F.col("end"))
        )

    annotations = examples.groupBy(document_key()).agg(
        F.flatten(F.collect_set("spans")).alias("spans")
    )
    sample = (
        find_candidates(examples)
        .join(annotations, "document")
        .select(
            F.xxhash64("document", "generator", "start").alias("draw"),
            F.array(*described.values()).alias("features"),
            F.coalesce(F.exists("spans", is_same), F.lit(False)).alias("label"),
            (F.pmod(F.xxhash64("document"), CALIBRATION_FOLD) == 0).alias("unseen"),
            "kind",
        )
        .orderBy("draw")
        .limit(max_candidates)
        .collect()
    )
    if len({row.unseen for row in sample}) < 2:
        raise ValueError(
            "the examples hold too few candidates to train on and to calibrate with"
        )
    _, rows, labels, unseen, kinds = map(np.array, zip(*sample))

    trees = boosting.fit_trees(rows[~unseen], labels[~unseen], list(described))
    margins = boosting.predict_margins(trees, rows, list(described))
    slope, intercept = boosting.fit_calibration(margins[unseen], labels[unseen])
    chances = boosting.sigmoid(slope * margins + intercept)
    folds = {kind: unseen & (kinds == kind) for kind in PII_KINDS}
    thresholds = {
        kind: boosting.best_threshold(chances[own], labels[own], miss_cost)
        for kind, own in folds.items()
    }
    return Detector(trees, slope, intercept, thresholds)


def select_spans(documents: DataFrame, detector: Detector) -> DataFrame:
    """The candidates to redact, with their ``probability``. Those of the trees go if they lie inside another span."""
    rank = F.array_position(F.lit(PII_KINDS), F.col("kind"))
    threshold = F.element_at(
        F.lit([detector.thresholds[kind] for kind in PII_KINDS]),
        F.col("rank").cast("int"),
    )
    probability = 1 / (
        1
        + F.exp(
            -detector.slope * boosting.margin_column(detector.trees)
            - detector.intercept
        )
    )
    outermost_first = Window.partitionBy("document").orderBy(
        "start", F.desc("end"), F.desc("by_rule"), "generator"
    )
    reached = F.max("end").over(
        outermost_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        find_candidates(documents)
        .withColumns(features() | {"rank": rank})
        # As the output of a generator, the probability cannot be inlined into the filter, feature by feature.
        .withColumn("probability", F.explode(F.array(probability)))
        .filter(F.col("by_rule") | (F.col("probability") >= threshold))
        .withColumn("reached", F.coalesce(reached, F.lit(0)))
        .filter(F.col("by_rule") | (F.col("end") > F.col("reached")))
        .select(
            "document",
            "start",
            "rank",
            "end",
            "kind",
            "by_rule",
            "probability",
            "start_byte",
            "end_byte",
        )
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """The text with a marker for each span. Bytes are cut, since finding a code point takes a walk from the start."""

    def between(raw: Column, start: Column, stop: Column) -> Column:
        return F.substring(raw, start.cast("int") + 1, (stop - start).cast("int")).cast(
            "string"
        )

    def assemble(raw: Column) -> Column:
        def with_gap(span: Column) -> Column:
            marked = F.concat(
                between(raw, span.covered, span.start_byte),
                F.lit("["),
                F.upper(span.kind),
                F.lit("]"),
            )
            return F.when(span.start_byte >= span.covered, marked)

        tail = between(raw, F.array_max(spans.end_byte), F.octet_length(raw))
        return F.concat_ws("", F.transform(spans, with_gap), tail)

    return F.when(spans.isNull(), text).otherwise(bind(text.cast("binary"), assemble))


def redact(documents: DataFrame, detector: Detector) -> DataFrame:
    """The documents with the ``spans`` of personal data in them, and a ``redacted_text`` with markers in their place.

    A span has ``kind``, ``start`` and ``end`` (code points from 0, the end exclusive), ``by_rule`` and the trees'
    ``probability``. Spans are ordered by start, then by kind as in ``KINDS``. Overlapping spans share the marker of
    the first.

    A null text is empty and has no spans. Long texts are searched whole. Repeated rows get the same result, and null
    is an id like any other. Other columns pass through, but for those named like a result, which are replaced. No
    rows give no rows.
    """
    selected = select_spans(documents, detector)
    earlier = (
        Window.partitionBy("document")
        .orderBy("start", "rank", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = selected.withColumn(
        "covered", F.coalesce(F.max("end_byte").over(earlier), F.lit(0))
    )
    found = placed.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct(*placed.columns[1:]))).alias("spans")
    )

    def results(facts: Column) -> dict[str, Column]:
        fields = ("kind", "start", "end", "by_rule", "probability")
        spans = F.transform(
            facts.spans,
            lambda span: F.struct(*(span[name].alias(name) for name in fields)),
        )
        return {
            "spans": F.coalesce(spans, F.array()),
            "redacted_text": _redact_spans(text_or_empty(), facts.spans),
        }

    return annotate(documents, found, results)
