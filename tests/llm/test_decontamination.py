import re

from casecast.llm.decontamination import (
    SearchSettings,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from casecast.llm.queries import benchmark_leaks
from casecast.llm.tables import TABLES, load
from casecast.session import overridden
from tests.building import make_df
from tests.comparing import assert_rows_equal, sum_plan_metric
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def _shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def _brute_force_contaminated_pairs(documents, items) -> list[tuple]:
    doc_shingles, item_shingles = (
        {row[0]: _shingles(row[1]) for row in rows} for rows in (documents, items)
    )
    containments = [
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in doc_shingles.items()
        for item_id, item in item_shingles.items()
    ]
    return [pair for pair in containments if pair[2] >= 0.8]


def test_query_matches_brute_force(spark, sample_dir):
    documents = load(spark, sample_dir, "documents").collect()
    expected = _brute_force_contaminated_pairs(
        documents, load(spark, sample_dir, "benchmark").collect()
    )
    rows = benchmark_leaks(spark, sample_dir).collect()
    actual = [
        (row.doc_id, int(item))
        for row in rows
        if row.contaminated
        for item in row["items"].split(",")
    ]
    assert expected and len(rows) == len(documents)
    assert_rows_equal(actual, [pair[:2] for pair in expected])


def test_finds_truncated_and_split_items_of_varying_length_across_blocks():
    items = [
        (n, generate_text(n, n_words))
        for n, n_words in enumerate((5, 6, 9, 14, 24, 54, 104, 504))
    ]
    documents = []
    for item_id, text in items:
        words, filler = text.split(), generate_text(100 + item_id, 3_000)
        documents += [
            f"{filler} {' '.join(words[: 4 + (len(words) - 4) * 4 // 5 - n_trimmed])}"
            for n_trimmed in (0, 1)
        ]
        documents += [
            f"{'!, '.join(words).upper()} {filler}",
            " ".join([*words[:20], filler, *words[20:]]),
        ]
    documents = list(enumerate(documents))
    leaks = find_leaks(
        make_documents_df(documents),
        make_df(items, TABLES["benchmark"]),
        SearchSettings(block_bytes=4_000),
    )
    assert_rows_equal(
        leaks.select("document.doc_id", "item_id", "containment"),
        _brute_force_contaminated_pairs(documents, items),
    )


def test_items_shorter_than_a_shingle_match_as_whole_phrases_at_any_position():
    items = [(n, generate_text(n, n)) for n in range(1, 7)] + [
        (7, generate_text(3, 3).upper()),
        (8, generate_text(4, 2)),
    ]
    texts, filler = [], generate_text(100, 30)
    for _, item in items:
        *prefix, last = words = item.split()
        texts += [
            item,
            f"{item} {filler}",
            f"{filler} {'!, '.join(words).upper()} {filler} {item}",
            f"{filler} {item}",
        ]
        texts += [
            f"{filler} {item}x",
            " ".join([*prefix, filler, last]),
            " ".join(prefix),
            last,
            " ".join(words[::-1]),
        ]

    def normalize_and_pad(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    expected = [
        (n, item_id, 1.0)
        for n, text in enumerate(texts)
        for item_id, item_text in items
        if normalize_and_pad(item_text) in normalize_and_pad(text)
    ]
    documents = make_documents_df(enumerate(texts))
    benchmark = make_df(items, TABLES["benchmark"])
    assert_rows_equal(
        find_leaks(documents, benchmark).select(
            "document.doc_id", "item_id", "containment"
        ),
        expected,
    )
    clean_ids = set(range(len(texts))) - {pair[0] for pair in expected}
    assert_rows_equal(
        drop_leaks(documents, benchmark).select("doc_id"), [(n,) for n in clean_ids]
    )


def test_drop_leaks_checks_all_blocks_without_shuffling_documents(spark):
    items = [(n, generate_text(n, 20)) for n in range(2)]
    documents = make_documents_df(
        (n, f"{generate_text(100 + n, 50)} {generate_text(n, 20)}") for n in range(4)
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        clean_df = drop_leaks(
            documents,
            make_df(items, TABLES["benchmark"]),
            SearchSettings(block_bytes=500),
        )
        assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]
    assert sum_plan_metric(clean_df, "Exchange", "shuffleRecordsWritten") == 0


def test_handles_edge_case_rows():
    item = generate_text(0, 12)
    benchmark = make_df(
        [(1, item), (1, item), (None, "Two words"), (2, None), (3, "…")],
        TABLES["benchmark"],
    )
    rows = [
        (1, None),
        (2, "…"),
        (3, "two words!"),
        (4, "not two words"),
        (None, item),
        (None, item),
    ]
    rows += [(6, "two other words")]
    documents = with_conflicting_columns(
        make_documents_df([*rows, (5, f"{generate_text(1, 400_000)} {item}")]),
        "containment",
        "item_id",
    )
    assert_rows_equal(
        flag_leaks(documents, benchmark).select(
            "doc_id", "contaminated", "item_ids", "containment"
        ),
        [(n, False, [], 0.0) for n in (1, 2, 6)]
        + [(n, True, [None], 1.0) for n in (3, 4)]
        + [(n, True, [1], 1.0) for n in (None, None, 5)],
    )
    clean_df = drop_leaks(documents, benchmark)
    assert (clean_df.columns, sorted(row.doc_id for row in clean_df.collect())) == (
        documents.columns,
        [1, 2, 6],
    )


def test_handles_empty_benchmark_null_text_and_empty_corpus():
    empty_benchmark, benchmark = (
        make_df(items, TABLES["benchmark"]) for items in ([], [(1, "a b")])
    )
    assert (
        not flag_leaks(make_documents_df([(1, "a b")]), empty_benchmark)
        .first()
        .contaminated
    )
    assert (
        not flag_leaks(make_documents_df([(1, None)]), benchmark).first().contaminated
    )
    assert flag_leaks(make_documents_df([]), benchmark).collect() == []
    assert (
        drop_leaks(make_documents_df([(1, "a b"), (2, None)]), empty_benchmark).count()
        == 2
    )
    assert drop_leaks(make_documents_df([]), benchmark).collect() == []
