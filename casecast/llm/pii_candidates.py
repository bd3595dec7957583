"""Generate candidate PII spans and compute format and context features for each.

The patterns use possessive quantifiers and match only from the start of a character run, so they run in linear time
and do not overflow the stack on long runs of digits or letters.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecast.llm.columns import bind, document_key, find_matches, text_or_empty

# Keywords that often precede each PII kind. Key order is the sort order for spans with the same start offset.
PII_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|courriel|correo",
    "ip": "ip|ipv6|host|server|client|address|login",
    "card": "card|visa|mastercard|amex|credit|carte|karte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|tax id|taxpayer",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "token|secret|key|password|bearer|apikey",
}
PII_KINDS = list(PII_KEYWORDS)

# Leading keywords and trailing units that suggest a number or code is not PII.
NON_PII_KEYWORDS = "order|invoice|version|release|isbn|sku|serial|ticket|tracking|commit|sha|checksum|total|price|page"
UNITS = "usd|eur|kg|km|ms|bytes|items|people|views"

CONTEXT_CHARS = 32


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]+", "")


def is_address(span: Column) -> Column:
    """Check that every octet of an IPv4 address is at most 255."""
    return F.forall(
        F.split(span, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?$"),
    )


def is_card_number(span: Column) -> Column:
    """Check that a span has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_digits(span)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(F.length(_digits(span)).between(14, 19), passes_luhn).otherwise(False)


def is_phone_number(span: Column) -> Column:
    """Check that a span has 10 to 15 digits."""
    return F.length(_digits(span)).between(10, 15)


def is_iban(span: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, the value mod 97 must be 1."""

    def mod97_step(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(span, "^(.{4})(.*)$", "$2$1")
    return F.aggregate(find_matches(rotated, "[A-Z0-9]"), F.lit(0), mod97_step) == 1


class CandidateGenerator(NamedTuple):
    """A regex that generates candidate spans for one PII kind.

    ``needs`` is a prefilter: every match contains it, so texts that do not match it are skipped. If the generator is
    ``strict``, a span that passes ``check`` is classified as PII by rule; otherwise the result is only a model feature.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    strict: bool = False
    needs: str = "[0-9]"


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OBFUSCATED_AT = r"(?i: ?[(\[{]at[)\]}] ?| @ )"
_OBFUSCATED_DOT = r"(?i: ?[(\[{]dot[)\]}] ?| dot )"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        strict=True,
        needs="@",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_address, strict=True
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", is_card_number, strict=True),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number, strict=True
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?:{_OBFUSCATED_AT}|(?i: at |@)(?={_DOMAIN_LABEL}{_OBFUSCATED_DOT}))"
        rf"{_DOMAIN_LABEL}(?:(?:\.|{_OBFUSCATED_DOT}){_DOMAIN_LABEL})++",
        needs=r"[(\[{@]| [Dd][Oo][Tt] ",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])", needs=":"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ ./-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
        is_card_number,
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        is_phone_number,
    ),
    CandidateGenerator("ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    CandidateGenerator(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        is_iban,
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"),
)


def _extract_context(match_index: Column, before: bool) -> Column:
    """Return up to ``CONTEXT_CHARS`` characters before or after ``spans[match_index]``.

    ``gaps`` holds the text around the matches. If the adjacent gap is too short, the context extends into further
    matches and gaps. Matches are never empty, so reading ``CONTEXT_CHARS`` of them is enough.
    """
    spans, gaps = F.col("spans"), F.col("gaps")

    def truncate(text: Column) -> Column:
        return (F.right if before else F.left)(text, F.lit(CONTEXT_CHARS))

    if before:
        first, last = F.greatest(match_index - CONTEXT_CHARS, F.lit(0)), match_index
    else:
        first, last = match_index + 1, F.least(
            match_index + 1 + CONTEXT_CHARS, F.size(spans)
        )

    def concat_gap_and_match(index: Column) -> Column:
        return F.concat_ws(
            "", truncate(gaps[index]), F.when(index < last, truncate(spans[index]))
        )

    adjacent_gap = truncate(gaps[last if before else first])
    extended_context = bind(
        F.concat_ws("", F.transform(F.sequence(first, last), concat_gap_and_match)),
        truncate,
    )
    return F.when(F.length(adjacent_gap) == CONTEXT_CHARS, adjacent_gap).otherwise(
        extended_context
    )


def _extract_matches(documents: DataFrame) -> DataFrame:
    """Return each match with its context and its end offset relative to the end of the generator's previous match."""
    prefilters = sorted({generator.needs for generator in GENERATORS})
    text = F.col("text")

    def run_generator(index: int, generator: CandidateGenerator) -> Column:
        matches = F.when(
            F.col("present")[prefilters.index(generator.needs)],
            find_matches(text, generator.pattern),
        )
        gaps = F.split(text, generator.pattern).alias("gaps")
        generator_id = F.lit(index).alias("generator")
        return bind(
            matches,
            lambda spans: F.when(
                F.size(spans) > 0, F.struct(generator_id, spans.alias("spans"), gaps)
            ),
        )

    def build_match(span: Column, index: Column) -> Column:
        gap = F.col("gaps")[index]
        return F.struct(
            index.alias("number"),
            span.alias("span"),
            _extract_context(index, before=True).alias("before"),
            _extract_context(index, before=False).alias("after"),
            (F.length(gap) + F.length(span)).alias("chars"),
            (F.octet_length(gap) + F.octet_length(span)).alias("bytes"),
        )

    prefilter_flags = F.array(
        *(text_or_empty().rlike(pattern) for pattern in prefilters)
    ).alias("present")
    generator_results = F.array(
        *(run_generator(index, generator) for index, generator in enumerate(GENERATORS))
    )
    return (
        documents.select(document_key(), text_or_empty().alias("text"), prefilter_flags)
        .select("document", F.inline(F.array_compact(generator_results)))
        .select("document", "generator", F.inline(F.transform("spans", build_match)))
    )


def _by_generator(value_fn: Callable[[CandidateGenerator], Column]) -> Column:
    case_expr = F.when(F.lit(False), None)
    for index, generator in enumerate(GENERATORS):
        case_expr = case_expr.when(F.col("generator") == index, value_fn(generator))
    return case_expr


def find_candidates(documents: DataFrame) -> DataFrame:
    """Return all candidate spans for each distinct ``document``. Spans from different generators may overlap.

    ``start`` and ``end`` are zero-based code point offsets; ``start_byte`` and ``end_byte`` are byte offsets.
    ``by_rule`` flags spans that pass a strict generator's check.
    """
    span = F.col("span")
    passes_check = _by_generator(
        lambda generator: generator.check(span) if generator.check else F.lit(True)
    )
    window = (
        Window.partitionBy("document", "generator")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _extract_matches(documents)
        .distinct()
        .repartition("document")
        .withColumns(
            {
                "end": F.sum("chars").over(window),
                "end_byte": F.sum("bytes").over(window),
            }
        )
        .withColumns(
            {
                "start": F.col("end") - F.length(span),
                "start_byte": F.col("end_byte") - F.octet_length(span),
            }
        )
        .withColumn("kind", _by_generator(lambda generator: F.lit(generator.kind)))
        .withColumn("checks", passes_check)
        .withColumn(
            "by_rule",
            F.col("checks") & _by_generator(lambda generator: F.lit(generator.strict)),
        )
        .drop("number", "chars", "bytes")
    )


def features() -> dict[str, Column]:
    """Return the integer feature columns that the tree model uses to classify a candidate."""
    span = F.col("span")
    before = F.lower("before")
    after = F.lower("after")

    def count_matches(pattern: str) -> Column:
        return F.size(find_matches(span, pattern))

    def follows_keyword(keywords: str) -> Column:
        return before.rlike(rf"(?<!\p{{L}})({keywords})(?!\p{{L}})")

    feature_columns = {
        **{
            f"generator_{index}": F.col("generator") == index
            for index in range(len(GENERATORS))
        },
        "passes_check": F.col("checks"),
        "length": F.length(span),
        "n_digits": count_matches("[0-9]"),
        "n_letters": count_matches("[A-Za-z]"),
        "n_groups": count_matches("[A-Za-z0-9]+"),
        "n_dots": count_matches(r"\."),
        "n_dashes": count_matches("-"),
        "n_switches": count_matches(
            "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"
        ),
        "has_brackets": span.rlike(r"[(\[{]"),
        "is_hexadecimal": span.rlike(r"^[\p{XDigit}-]++$"),
        "has_dialling_prefix": span.rlike(r"^[+0]"),
        "has_issuer_prefix": span.rlike("^[3-6]"),
        "follows_own_cue": _by_generator(
            lambda generator: follows_keyword(PII_KEYWORDS[generator.kind])
        ),
        "follows_impersonal_cue": follows_keyword(NON_PII_KEYWORDS),
        "is_assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "is_joined_before": before.rlike(r"[\p{L}\d][./_-]?\z"),
        "is_joined_after": after.rlike(r"^[./_-]?[\p{L}\d]"),
        "precedes_unit": after.rlike(rf"^ ?({UNITS})\b"),
    }
    return {name: value.cast("int") for name, value in feature_columns.items()}
