"""Generate synthetic labeled sentences to train the PII detector when no real labeled data is available.

All values are generated from templates. Hard negatives that resemble PII are included so that the tree model learns
when the format is sufficient and when the label depends on context.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.llm.columns import bind
from casecast.llm.pii_candidates import is_card_number, is_iban

# Character set for each template placeholder. "!" is a Luhn check digit and "=" is the two IBAN check digits.
ALPHABETS = {
    "#": digits,
    "%": digits[2:],
    "?": ascii_lowercase,
    "^": ascii_uppercase,
    "~": digits + "abcdef",
    "*": digits + ascii_letters,
}

# Templates identifiable as PII by format alone.
UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "?????.##@??????.com",
        "???? [at] ????? [dot] org",
        "??????(at)????.net",
        "????? at ?????? dot com",
    ],
    "ip": [
        "1##.%#.1##.%#",
        "2~~~:~~~:~~~~::~~~~:~~~",
        "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "fe80::~~~:~~~~",
    ],
    "card": [
        "4##############!",
        "###############!",
        "5### #### #### ###!",
        "4###.####.####.###!",
        "37##-######-####!",
    ],
    "phone": [
        "+1 (###) ###-####",
        "+%# ### #######",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0%# ### ####",
    ],
    "ssn": ["%##-##-####"],
    "iban": [
        "DE=" + "#" * 18,
        "GB= ^^^^ #### #### #### ##",
        "FR= #### #### #### #### #### ###",
        "NL=^^^^##########",
    ],
    "secret": [
        "??_????_#***********************",
        "???_#***********************************",
    ],
}

# Templates labeled as PII only when preceded by a keyword for their kind.
AMBIGUOUS_TEMPLATES = {
    "card": ["4###############", "################", "5### #### #### ####"],
    "phone": ["%#########", "0%#########", "%## ### ####"],
    "ssn": ["%########", "%## ## ####"],
    "secret": ["#" + "~" * 31, "#" + "~" * 39, "~" * 63 + "#"],
}

# Templates that are never PII: dates, times, amounts, versions, ISBNs, identifiers and paths.
NON_PII_TEMPLATES = [
    "20##-0#-1#",
    "19##-20##",
    "20##0#1#",
    "1#:0#:3#",
    "%#",
    "%###",
    "%# ### ###",
    "%##.###.###.### EUR",
    "%######### bytes",
    "1#########",
    "%.#.####.###",
    "978-#-###-#####-#",
    "^^-####-####-###",
    "^^##^^^^####^^^^",
    "~~~~~~~#-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
    "/????/20##-??????-????-?????????",
    "??????_????????_v#_?????",
    "/????/%#########/???",
    "0.%###############",
]

# Context around a value: a PII, non-PII or neutral prefix, and a suffix.
PII_PREFIXES = {
    "email": ["Write to ", "E-mail: ", "contact "],
    "ip": ["login from ", "client IP ", "host="],
    "card": ["Card number: ", "paid by Visa ", "my credit card is "],
    "phone": ["Call me on ", "Tel. ", "mobile: "],
    "ssn": ["SSN: ", "social security number ", "tax id "],
    "iban": ["IBAN ", "to the account ", "bank: "],
    "secret": ['token = "', "api_key=", "Bearer ", "the password is "],
}
NON_PII_PREFIXES = [
    "Order no. ",
    "invoice ",
    "version ",
    "commit ",
    'checksum = "',
    "tracking: ",
    "a total of ",
]
NEUTRAL_PREFIXES = ["", "and then ", "It was ", "see (", "as of now, ", "the end.\n"]
SUFFIXES = ["", ".", ", and so on", '" it says', ") of them", "\nNext", " or not"]


def _build_example_specs() -> list[tuple[str, str, list[str]]]:
    """Return ``(kind, template, prefixes)`` tuples. ``kind`` is empty for negative examples."""
    specs = [
        ("", template, NEUTRAL_PREFIXES + NON_PII_PREFIXES)
        for template in NON_PII_TEMPLATES
    ]
    for kind, templates in UNAMBIGUOUS_TEMPLATES.items():
        specs += [
            (kind, template, NEUTRAL_PREFIXES + PII_PREFIXES[kind])
            for template in templates
        ]
    for kind, templates in AMBIGUOUS_TEMPLATES.items():
        specs += [(kind, template, PII_PREFIXES[kind]) for template in templates]
        specs += [
            ("", template, NEUTRAL_PREFIXES + NON_PII_PREFIXES)
            for template in templates
        ]
    return specs


def _seeded_choice(choices: Column, *salt: Column) -> Column:
    return choices[
        F.pmod(F.xxhash64("doc_id", "seed", *salt), F.size(choices)).cast("int")
    ]


def _fill_template(template: Column) -> Column:
    alphabets = F.create_map(
        *(F.lit(text) for pair in ALPHABETS.items() for text in pair)
    )

    def sample_char(symbol: Column, index: Column) -> Column:
        return _seeded_choice(
            F.split(F.coalesce(F.try_element_at(alphabets, symbol), symbol), ""), index
        )

    def fill_check_digits(value: Column) -> Column:
        def find_first_valid(symbol: str, width: int, is_valid) -> Column:
            numbers = F.sequence(F.lit(0), F.lit(10**width - 1))
            candidates = F.transform(
                numbers, lambda number: F.lpad(number.cast("string"), width, "0")
            )
            return F.filter(
                F.transform(
                    candidates, lambda check: F.replace(value, F.lit(symbol), check)
                ),
                is_valid,
            )[0]

        luhn = find_first_valid("!", 1, is_card_number)
        iban = find_first_valid("=", 2, is_iban)
        return (
            F.when(value.contains("!"), luhn)
            .when(value.contains("="), iban)
            .otherwise(value)
        )

    return bind(
        F.concat_ws("", F.transform(F.split(template, ""), sample_char)),
        fill_check_digits,
    )


def generate_examples(
    spark: SparkSession, n_examples: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic sentences with ``doc_id``, ``text`` and labeled PII ``spans``."""
    specs = [
        F.split(F.lit("\t".join([kind, template, *prefixes])), "\t")
        for kind, template, prefixes in _build_example_specs()
    ]
    spec = F.col("recipe")
    prefix = F.col("lead")
    value = F.col("value")
    sentence = F.concat(prefix, value, _seeded_choice(F.lit(SUFFIXES), F.lit("ending")))
    start = F.length(prefix).cast("long")
    span = F.struct(
        spec[0].alias("kind"),
        start.alias("start"),
        (start + F.length(value)).alias("end"),
    )
    use_uppercase = F.pmod(F.xxhash64("doc_id", "seed"), 10) == 0
    return (
        spark.range(n_examples)
        .select(F.col("id").alias("doc_id"), F.lit(seed).alias("seed"))
        .withColumn("recipe", _seeded_choice(F.array(*specs), F.lit("recipe")))
        .withColumn(
            "lead", _seeded_choice(F.slice(spec, 3, F.size(spec)), F.lit("lead"))
        )
        .withColumn("value", F.explode(F.array(_fill_template(spec[1]))))
        .select(
            "doc_id",
            F.when(use_uppercase, F.upper(sentence)).otherwise(sentence).alias("text"),
            F.filter(F.array(span), lambda candidate: candidate.kind != "").alias(
                "spans"
            ),
        )
    )
