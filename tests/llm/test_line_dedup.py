import pytest

from casecast.llm.line_dedup import (
    LINE_HASH_COLUMNS,
    LineIndex,
    deduplicate_lines,
    hash_lines,
    strip_lines,
)
from casecast.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines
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

LINE = "é" + "x" * 39


def test_query_matches_reference_sql(spark, sample_dir):
    result = deduplicated_lines(spark, sample_dir)
    assert_rows_equal(
        result,
        run_sql_on_table(DEDUPLICATED_LINES_SQL, load(spark, sample_dir, "documents")),
    )
    assert not uses_python_workers(result)


def test_handles_thresholds_letter_case_and_edge_case_rows():
    short_line = LINE[:39]
    rare_line = "r" * 40
    long_text = "\n".join([LINE, "own"] * 50_000)
    rows = [
        (n, f"{short_line}\n \t{LINE.replace('x', 'X')}\r\n{rare_line}")
        for n in range(4)
    ]
    rows += [
        (3, rare_line),
        (4, short_line),
        (9, f"{LINE}\n\n{LINE}"),
        (10, LINE.upper()),
        (5, long_text),
    ]
    rows += [(6, None), (7, ""), (None, LINE), (None, LINE)]
    deduplicated_df = deduplicate_lines(
        with_conflicting_columns(make_documents_df(rows), "n_lines", "high", "line")
    )
    expected = [(n, 3, 1, f"{short_line}\n{rare_line}") for n in range(4)]
    expected += [
        (3, 1, 0, rare_line),
        (4, 1, 0, short_line),
        (9, 3, 0, f"{LINE}\n\n{LINE}"),
        (10, 1, 0, LINE.upper()),
    ]
    expected += [
        (5, 100_000, 50_000, "\n".join(["own"] * 50_000)),
        (6, 1, 0, ""),
        (7, 1, 0, ""),
    ]
    expected += [(None, 1, 1, "")] * 2
    assert_rows_equal(
        deduplicated_df.select("doc_id", "n_lines", "n_dropped", "kept_text"), expected
    )


def test_index_appends_compacts_and_resumes(spark, at):
    batches = [
        make_documents_df(
            (10 * n + k, f"{LINE}\n{generate_text(10 * n + k, 30)}") for k in (1, 2)
        )
        for n in range(5)
    ]
    levels = []
    for batch_no in (0, 1, 1, 2, 3, 0, 4):
        index = LineIndex(spark, at("it's a line-index"), runs_per_level=2)
        index.add(batch_no, hash_lines(batches[batch_no]))
        levels.append([run.level for run in index.runs()])
    assert levels == [[0], [1], [1], [1, 0], [2], [2], [2, 0]]
    assert_rows_equal(
        index.entries().filter("n_documents > 1").drop(*LINE_HASH_COLUMNS), [(10, 2)]
    )
    assert collect_by_id(strip_lines(batches[4], hash_lines(batches[4]), index))[
        42
    ].kept_text == generate_text(42, 30)
    assert spark.catalog.listTables() == []
    with pytest.raises(ValueError, match="batch 5 must come"):
        index.add(6, hash_lines(batches[0]))


def test_runs_are_read_without_a_shuffle(spark, at):
    index = LineIndex(spark, at("index"))
    index.add(0, hash_lines(make_documents_df([(1, LINE)])))
    assert (
        "Exchange"
        not in index.entries()._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_input():
    assert deduplicate_lines(make_documents_df([])).collect() == []
