"""Tests for message encoding and decoding, and for topic reads and writes."""

import json
import random
from datetime import UTC, datetime

import pytest

from casecast.schemas import CASES_FIELD
from casecast.sources import messages
from casecast.sources.topic import (
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.building import make_df, payload, publish_messages
from tests.comparing import assert_rows_equal


def make_payloads_df(*payloads):
    return make_df([(raw,) for raw in payloads], "payload binary")


def with_count(token: str) -> bytes:
    return f'{{"{CASES_FIELD}": {token}, "Entity": "A", "Code": NaN, "Year": 1990}}'.encode()


def test_decode_accepts_only_a_single_complete_json_object():
    # Synthetic test data: deliberately malformed payloads.
    malformed = [
        None,
        b"",
        b"  ",
        b"null",
        b'""',
        b"[]",
        b'[{"Entity": "A"}]',
        b'{"Entity": "A"',
        b'{"Entity": "A",}',
        b"{'Entity': 'A'}",
        b'{"Entity": "A"}}',
        b'{"Entity": "A"}]}',
        b'{"Entity": "A"},{}',
        b'{"Entity": "A"} x',
        b'{"Entity": "A", "Code": "\\x"}',
        b'{"Entity": "A", "Year": 01}',
        b'{"Entity": "\xc3("}',
    ]
    decoded_df = messages.decode(make_payloads_df(*malformed, b" {}\n"))
    null_fields = (None,) * 5
    assert_rows_equal(
        decoded_df,
        [
            *((raw, True, *null_fields) for raw in malformed),
            (b" {}\n", False, *null_fields),
        ],
    )


def test_non_int32_count_decodes_to_null_without_affecting_other_fields():
    counts = {"-2147483648": -(2**31)}
    counts |= dict.fromkeys(
        ["123.0", '"77"', "NaN", "2147483648", "1e2", "true", "[1]", '""']
    )
    decoded_df = messages.decode(make_payloads_df(*map(with_count, counts)))
    expected = [
        (with_count(token), False, "A", '"NaN"', 1990, cases, None)
        for token, cases in counts.items()
    ]
    assert_rows_equal(decoded_df, expected)


def test_lenient_decoding_flags_recovered_values():
    counts = {
        "5": (5.0, False),
        "123.0": (123.0, True),
        '"1,234"': (1234.0, True),
        "3000000000": (3e9, True),
    }
    counts |= dict.fromkeys(["NaN", "null", '"n/a"', "true", "[1]"], (None, False))
    decoded_df = messages.decode_leniently(
        make_payloads_df(b"junk", *map(with_count, counts))
    )
    expected = [(with_count(token), *outcome) for token, outcome in counts.items()]
    assert_rows_equal(
        decoded_df.select("payload", "cases", "cases_recovered"), expected
    )


def test_recovered_year_must_be_a_valid_int32():
    decoded_df = messages.decode_leniently(
        make_payloads_df(*(payload("A", "B", yr, 1) for yr in ("1,990", 1990.5, 3e9)))
    )
    assert_rows_equal(
        decoded_df.select("yr", "yr_recovered"),
        [(1990, True), (None, False), (None, False)],
    )


def test_encode_decode_round_trip():
    records = [
        ('Isle, "The" \\ \t é Мир', " x ", 1990, -5, "a.csv"),
        (None, None, None, None, "b.csv"),
    ]
    encoded_df = messages.encode(
        make_df(
            records, "entity string, code string, yr int, cases int, file_name string"
        )
    )
    assert_rows_equal(
        messages.decode(encoded_df).select("entity", "code", "yr", "cases", "origin"),
        records,
    )
    assert all(CASES_FIELD.encode() in row.payload for row in encoded_df.collect())


def test_offsets_increase_across_published_batches(spark, at):
    for batch in ([b"1", b"2"], [], [b"3"], [b"4", b"5"]):
        publish_messages(at("topic"), batch)
    received = open_topic(spark, at("topic")).read().orderBy("msg_offset").collect()
    assert [row.payload for row in received] == [b"1", b"2", b"3", b"4", b"5"]
    assert len({row.msg_offset for row in received}) == 5


def test_labelled_publish_is_idempotent_and_atomic(spark, at):
    topic = open_topic(spark, at("topic"))
    batch_df = make_df(
        [(b"1", "a.csv"), (b"2", "b.csv")], "payload binary, origin string"
    )
    failing_df = batch_df.selectExpr(
        "payload", "if(origin = 'b.csv', raise_error('disk full'), origin) AS origin"
    )
    with pytest.raises(Exception, match="disk full"):
        topic.publish(failing_df, "first")
    topic.publish(batch_df, "first")
    topic.publish(batch_df, "first")
    assert_rows_equal(topic.read().select(batch_df.columns), batch_df.collect())


def test_open_topic_parses_kafka_urls(spark):
    assert open_topic(spark, "kafka://one:9092,two:9092/cases") == KafkaTopic(
        spark, "one:9092,two:9092", "cases"
    )
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_records_preserve_payload_and_origin():
    sent_record = to_kafka_records(
        make_df([(b"{}", "a.csv")], "payload binary, origin string")
    ).first()
    timestamp = datetime(2025, 3, 1, 12, tzinfo=UTC)
    headers = [header.asDict() for header in sent_record.headers]
    records_df = make_df(
        [
            (sent_record.value, headers, 1, 0, timestamp),
            (b"", None, 0, 1, timestamp),
            (b"", [], 0, 0, timestamp),
        ],
        "value binary, headers array<struct<key: string, value: binary>>, "
        "partition int, offset long, timestamp timestamp",
    )
    naive_timestamp = timestamp.replace(tzinfo=None)
    expected = [
        (1, naive_timestamp, b"{}", "a.csv"),
        (2**16, naive_timestamp, b"", None),
        (0, naive_timestamp, b"", None),
    ]
    assert_rows_equal(from_kafka_records(records_df), expected)


def _random_payload(rng: random.Random) -> str:
    """Generate a synthetic payload that may have invalid fields, be truncated or be surrounded by junk."""
    values = [
        "1990",
        '"1990"',
        "12.0",
        "null",
        "NaN",
        "3000000000",
        "[1,{}]",
        '{"a":1,"a":2}',
        '[{"b":{"a":1,"a":2},"c":3}]',
    ]
    fields = [
        ("Entity", '"A"'),
        ("Code", '"B"'),
        *((name, rng.choice(values)) for name in ("Year", CASES_FIELD, "seal")),
    ]
    text = (
        "{"
        + ",".join(
            f'"{name}":{value}' for name, value in rng.sample(fields, rng.randint(3, 5))
        )
        + "}"
    )
    junk = [""] * 12 + [
        " ",
        ',"x":1',
        ',"closed":true} junk',
        ",{}",
        "{},",
        "]}",
        "[",
        "]",
        '{}],"parts":[{},',
        '"',
        "}",
    ]
    return (
        rng.choice(junk)
        + text[: rng.choice([None, None, None, rng.randrange(len(text))])]
        + rng.choice(junk)
    )


def _decode_with_python(text: str) -> tuple:
    try:
        body = json.loads(text)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return True, None, None, None, None
    numbers = (body.get(name) for name in ("Year", CASES_FIELD))
    return (
        False,
        body.get("Entity"),
        body.get("Code"),
        *(n if type(n) is int and n < 2**31 else None for n in numbers),
    )


def test_decode_handles_braces_in_strings_and_surrounding_whitespace():
    texts = [
        '{"Entity":"A}","Year":1}',
        '{"Entity":"{A","Year":1}',
        '{"Entity":"A}',
        '{"Entity":"A"}}',
        "{}",
        "{",
        "}",
    ]
    texts += [
        '{"Entity":"A","Code":{"Year":1}',
        '{"Entity":"A",}',
        '[{"Entity":"A"}',
        '{"Entity":"Мир","Year":[1]}',
    ]
    texts += [f" {text}\n" for text in texts]
    decoded_df = messages.decode(
        make_payloads_df(*(text.encode() for text in texts))
    ).drop("sent_text")
    assert_rows_equal(
        decoded_df, [(text.encode(), *_decode_with_python(text)) for text in texts]
    )


def test_decode_matches_python_json_parser_on_fuzzed_payloads():
    rng = random.Random(0)
    texts = [
        '{"Entity":"A","Code":"B","Year":1990},"x":1',
        '{"Entity":"A","Code":"B"},"closed":true} junk',
    ]
    texts += [
        '{"Entity":"A","Code":"B","Year":{"a":1,"a":2}}',
        *(_random_payload(rng) for _ in range(5000)),
    ]
    decoded_df = messages.decode(
        make_payloads_df(*(text.encode() for text in texts))
    ).drop("sent_text")
    assert_rows_equal(
        decoded_df, [(text.encode(), *_decode_with_python(text)) for text in texts]
    )
