"""Tests for CSV parsing and the jobs that ingest CSV uploads."""

import csv
import io
import random
from pathlib import Path

from casecast.jobs import ingest
from casecast.schemas import CASE_HISTORY, CSV_LINES
from casecast.session import overridden
from casecast.sources.messages import decode
from casecast.sources.stores import history_table
from casecast.sources.topic import open_topic
from casecast.sources.uploads import (
    malformed_lines,
    parse_lines,
    read_lines,
    read_uploads,
    restore_uploads,
)
from tests.building import make_df, write_csv
from tests.comparing import assert_rows_equal


def test_reads_columns_by_position_regardless_of_header(spark, at):
    write_csv(
        at("uploads"),
        "a b+c%20.csv",
        '"Isle, ""The""",,1990,"1,234"\r',
        "too,few",
        "",
        "one,too,1,2,many",
    )
    write_csv(
        at("uploads/deeper"),
        "b.csv",
        " Мир ,x\\,2001*,5.0",
        header="\N{BYTE ORDER MARK}name,iso",
    )
    expected = [
        ("a b+c%20.csv", 'Isle, "The"', None, 1990, 1234),
        ("b.csv", " Мир ", "x\\", None, 5),
    ]
    assert_rows_equal(read_uploads(spark, at("uploads")), expected)
    assert_rows_equal(
        read_uploads(spark, at("uploads")).select("yr"), [(1990,), (None,)]
    )


def test_unicode_noncharacter_does_not_corrupt_current_or_next_line():
    lines_df = make_df(
        [("a.csv", 2, "A\uffffB,AAA,1990,1"), ("a.csv", 3, "C,CCC,1991,2")], CSV_LINES
    ).coalesce(1)
    assert_rows_equal(
        parse_lines(lines_df).select("kind", "code", "yr"),
        [("record", "AAA", 1990), ("record", "CCC", 1991)],
    )


def test_malformed_line_prefilter_matches_full_parse():
    # Synthetic data: random lines of delimiters, quotes and special characters that could break a parser.
    rng = random.Random(2)
    raw_lines = [
        "".join(rng.choices(',,,,,,ab "#\\\x00\r\n\t\uffff\ufeffé', k=rng.randrange(9)))
        for _ in range(5000)
    ]
    lines_df = make_df(
        [("a.csv", line_no, line) for line_no, line in enumerate(raw_lines, 1)],
        CSV_LINES,
    )
    expected = (
        parse_lines(lines_df)
        .filter("kind = 'malformed'")
        .select(lines_df.columns)
        .collect()
    )
    assert_rows_equal(malformed_lines(lines_df), expected)


def test_parsing_archived_lines_and_restored_files_matches_python_csv(spark, at):
    # Synthetic data: random fields containing delimiters and quotes, with some lines truncated.
    rng, raw_lines = random.Random(1), []
    for _ in range(3000):
        buffer = io.StringIO()
        fields = [
            "".join(rng.choices('ab ,"\\\t#é', k=rng.randrange(5)))
            for _ in range(rng.choice([3, 4, 4, 5]))
        ]
        csv.writer(buffer, lineterminator="").writerow(fields)
        raw_lines.append(
            buffer.getvalue()[: rng.choice([None, None, rng.randrange(20)])]
        )
    parsed_rows = [next(csv.reader([line]), []) for line in raw_lines[1:]]
    expected = [
        (fields[0] or None, fields[1] or None)
        for fields in parsed_rows
        if len(fields) == 4
    ]

    lines_df = make_df(
        [("long.csv", line_no, line) for line_no, line in enumerate(raw_lines, 1)],
        CSV_LINES,
    )
    restore_uploads(lines_df, at("uploads"), lines_per_part=700)
    assert len(list(Path(at("uploads")).glob("upload=long.csv.*"))) == 5
    assert_rows_equal(
        parse_lines(lines_df).filter("kind = 'record'").select("entity", "code"),
        expected,
    )
    assert_rows_equal(
        read_uploads(spark, at("uploads"))
        .filter("file_name = 'long.csv'")
        .select("entity", "code"),
        expected,
    )


def test_preserves_line_numbers_across_input_splits(spark, at):
    uploads = {
        "long.csv": [f"line {i}" if i % 7 else "" for i in range(2000)],
        "short.csv": ["only"],
    }
    for file_name, lines in uploads.items():
        write_csv(at("uploads"), file_name, *lines, header="head")
    expected = [
        (file_name, *line)
        for file_name, lines in uploads.items()
        for line in enumerate(["head", *lines], 1)
    ]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert spark.read.text(at("uploads")).rdd.getNumPartitions() > 5
        assert_rows_equal(read_lines(spark, at("uploads")), expected)


def test_publish_uploads_preserves_duplicate_records(spark, at):
    write_csv(at("uploads"), "a.csv", "A,AAA,1990,1", "A,AAA,1990,1", "broken", ",,,")
    ingest.publish_uploads(spark, at("uploads"), at("topic"))
    published_df = decode(open_topic(spark, at("topic")).read()).select(
        "entity", "code", "yr", "cases"
    )
    assert_rows_equal(published_df, [("A", "AAA", 1990, 1)] * 2 + [(None,) * 4])


def test_quarantines_malformed_lines(spark, at):
    lines = [
        ("a.csv", 1, "odd header"),
        ("a.csv", 2, "A,AAA,1990,1"),
        ("a.csv", 3, '"cut, off'),
        ("a.csv", 4, ""),
    ]
    audit_df = ingest.validate_uploads(make_df(lines, CSV_LINES), at("quarantine"))
    assert_rows_equal(spark.read.parquet(at("quarantine")), [lines[2]])
    assert_rows_equal(audit_df, [("a.csv", False, 1, 1, 1, 0, 0, 0, 0)])


def test_load_history_replaces_all_rows_of_matching_keys_and_is_idempotent(spark, at):
    table = history_table(spark, at("history"))
    existing_rows = [
        ("A", '"NaN"', 1990, "1"),
        ("A", None, 1990, "2"),
        ("A", "nan", 1991, "~3"),
        (None, "", None, "4"),
    ]
    table.replace(make_df(existing_rows, CASE_HISTORY))
    write_csv(
        at("uploads"), "1.csv", "A,,1990,99", "B,BBB,1990,5", ",BBB,1990,5", "B,BBB,,5"
    )
    write_csv(at("uploads"), "2.csv", "A,NaN,1990,9", 'A,,1990,"1,0"', "A,,1990,")
    expected = [
        ("A", None, 1990, "10", "2.csv"),
        ("B", "BBB", 1990, "5", "1.csv"),
        ("A", None, 1991, "~3", None),
        (None, None, None, "4", None),
    ]
    for _ in range(2):
        ingest.load_history(spark, at("uploads"), at("history"))
        assert_rows_equal(table.read(), expected)


def test_load_history_writes_only_uploaded_rows(spark, at):
    table = history_table(spark, at("history"))
    table.replace(
        make_df([(f"P{n}", "XXX", 1990, "1") for n in range(500)], CASE_HISTORY)
    )
    write_csv(at("uploads"), "1.csv", "P7,XXX,1990,2")
    ingest.load_history(spark, at("uploads"), at("history"))
    assert [
        spark.read.parquet(version_dir).count()
        for version_dir in table.versions.current()
    ] == [500, 1]
    assert_rows_equal(table.read().groupBy("cases").count(), [("1", 499), ("2", 1)])


def test_restore_uploads_supports_arbitrary_file_names(spark, at):
    file_names = ["Мир" * 40 + ".csv", "a/b=%2F *+~.1", "_hidden", ""]
    restore_uploads(
        make_df([(name, 2, "A,AAA,1990,1") for name in file_names], CSV_LINES),
        at("uploads"),
    )
    assert_rows_equal(
        read_uploads(spark, at("uploads")).select("file_name", "yr"),
        [(name, 1990) for name in file_names],
    )


def test_publish_by_header_counts_rejected_lines_per_file(spark, at, caplog):
    write_csv(at("uploads"), "a.csv", "1990,A,x", "1990,A", header="Year,Entity,Note")
    write_csv(at("uploads"), "b.csv", "BBB", header="Code")
    counts_df = ingest.publish_by_header(
        spark, at("uploads"), at("topic"), at("quarantine")
    )
    assert_rows_equal(counts_df, [("a.csv", 1, 1), ("b.csv", 1, 0)])
    published_df = decode(open_topic(spark, at("topic")).read()).select(
        "entity", "code", "yr"
    )
    assert_rows_equal(published_df, [("A", None, 1990), (None, "BBB", None)])
    assert "1 lines do not fit their header" in caplog.text
