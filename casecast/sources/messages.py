"""Encode records as JSON messages and decode them into typed columns. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.numbers import decimal_number
from casecast.schemas import (
    CASES_FIELD,
    CODE_FIELD,
    ENTITY_FIELD,
    RECORD_FIELDS,
    YEAR_FIELD,
)

NUMBER_FIELDS = (YEAR_FIELD, CASES_FIELD)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "broken",
}

ACCEPTED = "accepted"
MALFORMED = "malformed"
NO_KEY = "no_key"


def encode(records: DataFrame) -> DataFrame:
    """Serialize each record as a JSON message for publishing. Missing values are written as null."""
    body = F.struct(
        *(F.col(column).alias(field) for column, field in RECORD_FIELDS.items())
    )
    text = F.to_json(body, {"ignoreNullFields": "false"})
    return records.select(
        text.cast("binary").alias("payload"), F.col("file_name").alias("origin")
    )


def _message_schema(number_type: str) -> str:
    numeric_ddl = ", ".join(f"`{name}` {number_type}" for name in NUMBER_FIELDS)
    return f"{ENTITY_FIELD} string, {CODE_FIELD} string, {numeric_ddl}, timestamp string, seal string"


def _parse_flat_object(text: Column) -> Column:
    """Parse a flat JSON object (the common case), returning null for anything else.

    An object must end with a closing brace. If the only one is the last character, there can be no trailing data.
    """
    is_flat = text.startswith("{") & (
        F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1
    )
    parsed = F.from_json(
        text, f"{_message_schema('variant')}, broken string", STRICT_JSON_OPTIONS
    )
    validated = F.transform(
        F.array(parsed),
        lambda body: F.when(body.broken.isNull(), body.dropFields("broken")),
    )
    return F.when(is_flat, validated[0])


def _parse_single_object(text: Column, number_type: str) -> Column:
    """Parse the text, returning null unless it is exactly one JSON object and every field parses.

    ``from_json`` stops after the first value and ignores trailing data. To detect this, the text is wrapped in an
    array between two sentinel objects and must parse as the only element between them. The sentinels contain the
    text's own digest, so the payload cannot forge them.
    """

    def parse_with_sentinels(digest: Column) -> Column:
        sentinel = F.concat(F.lit('{"seal":"'), digest, F.lit('"}'))
        envelope = F.from_json(
            F.concat(
                F.lit('{"parts":['),
                sentinel,
                F.lit(","),
                text,
                F.lit(","),
                sentinel,
                F.lit("]}"),
            ),
            f"parts array<struct<{_message_schema(number_type)}>>, broken string",
            STRICT_JSON_OPTIONS,
        )

        def extract_body(parsed: Column) -> Column:
            first, middle, last = (F.get(parsed.parts, index) for index in range(3))
            sentinels_match = (
                (F.size(parsed.parts) == 3)
                & (first.seal == digest)
                & (last.seal == digest)
            )
            return F.when(parsed.broken.isNull() & sentinels_match, middle)

        return F.transform(F.array(envelope), extract_body)[0]

    return F.transform(F.array(F.md5(text)), parse_with_sentinels)[0]


def _parse_body_fallback(text: Column) -> Column:
    """Parse payloads whose year or count is not a valid variant, e.g. an object with duplicate keys (slow path)."""

    def cast_numbers_to_variant(body: Column) -> Column:
        int_body = F.from_json(text, _message_schema("int"))
        result = body
        for name in NUMBER_FIELDS:
            result = result.withField(
                f"`{name}`",
                F.coalesce(int_body[name].cast("variant"), body[name].cast("variant")),
            )
        return result

    has_nested_value = text.rlike(r":\s*[\[{]")
    return F.when(
        has_nested_value,
        F.transform(
            F.array(_parse_single_object(text, "string")), cast_numbers_to_variant
        )[0],
    )


def _with_parsed_body(messages: DataFrame) -> DataFrame:
    """Add the parsed payload as ``body``, which is null unless the payload is one complete UTF-8 JSON object.

    Numeric fields are parsed as variants, which accept almost any JSON value and preserve its type. Parsers are
    tried cheapest first, and each runs only on the payloads that the previous ones could not parse.
    """
    text = F.col("payload").cast("string")
    parse_attempts = (
        _parse_flat_object(text),
        _parse_single_object(text, "variant"),
        _parse_body_fallback(text),
    )
    body = F.when(F.is_valid_utf8(text), F.coalesce(*parse_attempts))
    # Use explode so the payload is parsed once; a plain projection would be inlined into each downstream filter.
    return messages.select("*", F.explode(F.array(body)).alias("body"))


def _integer_literal(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def decode(messages: DataFrame) -> DataFrame:
    """Decode with the strict schema, adding ``malformed``, ``entity``, ``code``, ``yr``, ``cases`` and ``sent_text``.

    A year or count is kept only if it is a JSON integer that fits in 32 bits. An unquoted NaN in a string field
    decodes to ``"NaN"``, including the quotes. An invalid field does not affect the other fields.
    """
    body = F.col("body")
    return _with_parsed_body(messages).select(
        *messages.columns,
        body.isNull().alias("malformed"),
        body[ENTITY_FIELD].alias("entity"),
        body[CODE_FIELD].alias("code"),
        _integer_literal(body[YEAR_FIELD]).alias("yr"),
        _integer_literal(body[CASES_FIELD]).alias("cases"),
        body["timestamp"].alias("sent_text"),
    )


def decode_leniently(messages: DataFrame) -> DataFrame:
    """Decode the well-formed messages, also accepting number formats such as ``123.0`` or ``"1,234"``.

    ``cases`` is returned as a double. ``yr_recovered`` and ``cases_recovered`` flag values that ``decode`` discards.
    """
    body, year = F.col("body"), F.col("yr")
    raw_values = {"yr": body[YEAR_FIELD], "cases": body[CASES_FIELD]}
    recovery_flags = {
        f"{name}_recovered": F.isnotnull(name)
        & _integer_literal(raw_values[name]).isNull()
        for name in raw_values
    }
    # Keep these as separate projections because each references the previous result several times.
    return (
        _with_parsed_body(messages)
        .filter(body.isNotNull())
        .withColumns({"entity": body[ENTITY_FIELD], "code": body[CODE_FIELD]})
        .withColumns(
            {name: value.try_cast("string") for name, value in raw_values.items()}
        )
        .withColumns({name: decimal_number(F.col(name)) for name in raw_values})
        .withColumn("yr", F.when(year == F.rint(year), year.try_cast("int")))
        .withColumns(recovery_flags)
        .drop("body")
    )


def classify_message() -> Column:
    """Classify a decoded message as malformed, missing its series key, or accepted."""
    has_null_key = F.col("entity").isNull() | F.col("code").isNull()
    return (
        F.when(F.col("malformed"), MALFORMED)
        .when(has_null_key, NO_KEY)
        .otherwise(ACCEPTED)
    )
