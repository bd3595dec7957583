from casecast.llm.quality import apply_quality_rules
from casecast.llm.queries import TEXT_MEASURES_SQL, quality_verdicts
from casecast.llm.tables import load
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_text,
    uses_python_workers,
    run_sql_on_table,
    with_conflicting_columns,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_query_matches_reference_sql_and_keeps_valid_documents(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    rows = result_df.collect()
    assert_rows_equal(
        [row[: len(METRIC_COLUMNS)] for row in rows],
        run_sql_on_table(TEXT_MEASURES_SQL, load(spark, sample_dir, "documents")),
    )
    assert sum(row.kept for row in rows) >= 0.98 * sum(
        not row.base_failed for row in rows
    )
    assert not uses_python_workers(result_df)


def test_metrics_for_edge_cases_and_long_texts():
    texts = [
        None,
        "",
        " \n\t\n",
        "a a a a",
        "x y z q x y z",
        "<😀>\n \n<😀>\n \n<😀> ",
        "a\xa0b\x0bc",
        generate_text(1, 60_000) * 2,
    ]
    documents_df = make_documents_df(enumerate(texts))
    rows = sorted(
        map(tuple, apply_quality_rules(documents_df).select(METRIC_COLUMNS).collect())
    )
    assert rows[0] == (0, 0, 0, 0, 0, 0, True)
    assert rows[3:6] == [
        (3, 4, 4, 0, 0, 4, True),
        (4, 7, 7, 0, 0, 6, True),
        (5, 3, 9, 6, 1, 0, True),
    ]
    assert_rows_equal(rows, run_sql_on_table(TEXT_MEASURES_SQL, documents_df))


def test_boilerplate_lines_are_removed_per_host():
    footer = generate_text(0, 70)
    rows = [
        (n, f"{generate_text(n, 80)}\nPage {n} of  THE site", None) for n in range(1, 6)
    ]
    rows += [(6, f"page 77 of the site\n{generate_text(6, 80)}", "other")]
    rows += [
        (n, f"{generate_text(n, 69 + n % 2)}\n{footer}", "farm") for n in range(10, 16)
    ]
    rows_by_id = collect_by_id(apply_quality_rules(make_documents_df(rows)))
    assert (
        rows_by_id[1].clean_text,
        rows_by_id[1].n_removed_lines,
        rows_by_id[1].kept,
    ) == (generate_text(1, 80), 1, True)
    assert (rows_by_id[6].clean_text, rows_by_id[6].n_removed_lines) == (
        rows_by_id[6].text,
        0,
    )
    assert [
        (rows_by_id[n].n_kept_words, rows_by_id[n].base_failed, rows_by_id[n].kept)
        for n in (10, 11)
    ] == [
        (69, False, False),
        (70, False, True),
    ]
    assert not any(
        row.n_removed_lines
        for row in apply_quality_rules(make_documents_df(rows), max_share=1.0).collect()
    )


def test_repeated_passage_filtering_is_independent_of_host_size():
    texts = [
        f"{generate_text(n, 20)}\n{generate_text(100 if n < 6 else 101, 60)}"
        for n in range(10)
    ]
    rows, expected = [], []
    for size in (100, 10_000):
        rows += [
            (
                size + n,
                texts[n] if n < 10 else generate_text(size + n, 5),
                f"host of {size}",
            )
            for n in range(size)
        ]
        expected += [(size + n, generate_text(n, 20), 1, False) for n in range(6)]
        expected += [(size + n, texts[n], 0, True) for n in range(6, 10)]
    result_df = apply_quality_rules(make_documents_df(rows)).filter("NOT base_failed")
    assert_rows_equal(
        result_df.select("doc_id", "clean_text", "n_removed_lines", "kept"), expected
    )


def test_duplicate_rows_count_once_and_extra_columns_are_preserved():
    rows = [(1, generate_text(1, 60))] * 9 + [
        (None, generate_text(2, 60)),
        (None, "short"),
    ]
    results = apply_quality_rules(
        with_conflicting_columns(make_documents_df(rows), "kept", "host", "_measures")
    ).collect()
    assert sorted(row.kept for row in results) == [False] + [True] * 10
    assert {
        (row.document, row["_document"], row.host, row["_measures"]) for row in results
    } == {("own",) * 4}


def test_quality_rules_handle_empty_input():
    assert apply_quality_rules(make_documents_df([])).collect() == []
