"""Column expressions for documents, and helpers that join per-document results back to them."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An alias is not enough: the optimizer may inline it into a lambda, where it is evaluated once per array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. An empty string yields one empty line."""
    return F.split(text, "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers``. A null array leaves the text unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        bind(split_lines(text), join_remaining_lines)
    )


def document_key() -> Column:
    """Build the document join key: a non-null struct that sorts by ``doc_id``, nulls first.

    The hash field is nullable to match keys read from a file; a cast between the two schemas would add a shuffle.
    """
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct(F.col("doc_id"), text_hash.alias("text_hash")).alias("document")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def annotate(
    documents: DataFrame,
    annotations: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``annotations`` and add the columns returned by ``derive``, replacing any with the same name.

    ``annotations`` must have at most one row per ``document``; ``derive`` receives it as a struct, or null if there is
    no match. The text is shuffled only if a downstream expression needs it.
    """
    key_col = unique_column_name(documents, "_document")
    struct_col = unique_column_name(documents, "_facts")
    lookup = annotations.select(
        F.col("document").alias(key_col), F.struct("*").alias(struct_col)
    )
    joined = documents.withColumn(key_col, document_key()).join(lookup, key_col, "left")
    return joined.withColumns(dict(derive(F.col(struct_col)))).drop(key_col, struct_col)


def select_distinct_documents(
    documents: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Deduplicate ``documents`` by document key and keep those listed in ``selected_keys.document``."""
    key_col = unique_column_name(documents, "_document")
    deduplicated = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(
        selected_keys.select(F.col("document").alias(key_col)), key_col, "semi"
    ).drop(key_col)
