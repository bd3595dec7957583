"""Normalization and classification of entity names and codes."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifies multi-country aggregates by a case-insensitive match anywhere in the name.
AGGREGATE_PATTERN = "(?i)region|wb"

# Placeholder values for a missing code.
MISSING_CODES = ("NaN", "nan", "")

COUNTRY_CODE_PATTERN = r"(?U)\A\s*([A-Z]{3})\s*\z"


def is_aggregate(entity: Column, pattern: str = AGGREGATE_PATTERN) -> Column:
    """Check whether the entity is a multi-country aggregate, whose cases are already reported by its members."""
    return entity.rlike(pattern)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def clean_code(code: Column) -> Column:
    """Remove double quotes from the code, then convert missing-value placeholders to null."""
    unquoted = F.replace(code, F.lit('"'))
    return F.when(~unquoted.isin(*MISSING_CODES), unquoted)


def country_code(code: Column) -> Column:
    """Normalize a raw code to three uppercase letters for the map, or null if it does not match that format."""
    return F.nullif(
        F.regexp_extract(F.upper(clean_code(code)), COUNTRY_CODE_PATTERN, 1), F.lit("")
    )


def folded_name(entity: Column) -> Column:
    """Trim, NFC-normalize and lowercase an entity name so that its variants compare equal."""

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.lower(normalize_nfc(trim_whitespace(entity)))
