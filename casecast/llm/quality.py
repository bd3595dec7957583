"""Quality filtering: per-document text metrics and per-host boilerplate line removal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.llm.columns import (
    WORD_PATTERN,
    annotate,
    bind,
    document_key,
    split_lines,
    find_matches,
    unique_column_name,
    text_or_empty,
    remove_lines,
)
from casecast.operators.skew import join_lookup
from casecast.sources.files import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting the n-grams by hash makes duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(WINDOW_WORDS))
        return F.struct(F.xxhash64(*ngram_words).alias("hash"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.hash == F.get(ngrams, index - 1).hash) | (
                ngram.hash == F.get(ngrams, index + 1).hash
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), build_ngram)
    )
    return F.when(
        F.size(words) > WINDOW_WORDS,
        bind(bind(ngrams, find_duplicate_starts), count_covered),
    ).otherwise(0)


def text_metrics(text: Column) -> Column:
    """Return a struct of metrics computed independently for each document.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by trigrams that occur more than once).
    """

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.size(find_matches(text, SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(find_matches(text, WORD_PATTERN), compute_metrics)


def _hash_normalized_lines(documents: DataFrame, host_col: str) -> DataFrame:
    """Hash each non-blank line after normalizing case, whitespace and numbers."""
    normalized_text = F.regexp_replace(F.lower(text_or_empty()), "[0-9]+", "0")
    return (
        documents.select(
            document_key(),
            F.xxhash64(host_col).alias("host"),
            split_lines(normalized_text).alias("lines"),
        )
        .select(
            "document", "host", F.posexplode_outer("lines").alias("line_no", "line")
        )
        .filter(F.col("line").rlike(WORD_PATTERN))
        .withColumn("words", find_matches(F.col("line"), WORD_PATTERN))
        .select(
            "document",
            "host",
            "line_no",
            F.xxhash64("words").alias("line"),
            F.size("words").alias("n_words"),
        )
    )


def find_frequent_lines(
    documents: DataFrame, host_col: str, max_documents: int, max_share: float
) -> DataFrame:
    """Return the ``line_numbers`` and total ``n_words`` of lines above both per-host thresholds, by ``document``."""
    lines = materialize(_hash_normalized_lines(documents, host_col), "lines")
    counts = lines.groupBy("host", "line").agg(
        F.count_distinct("document").alias("n_documents")
    )
    frequent_lines = materialize(
        counts.filter(F.col("n_documents") > max_documents), "recurring"
    )
    if max_share > 0:
        thresholds = lines.groupBy("host").agg(
            (max_share * F.count_distinct("document")).alias("allowed")
        )
        frequent_lines = join_lookup(frequent_lines, thresholds, ["host"]).filter(
            F.col("n_documents") > F.col("allowed")
        )
    return (
        join_lookup(
            lines, frequent_lines.select("host", "line"), ["host", "line"], "semi"
        )
        .groupBy("document")
        .agg(F.collect_set(F.struct("line_no", "n_words")).alias("removed"))
        .select(
            "document",
            F.col("removed.line_no").alias("line_numbers"),
            F.aggregate(
                "removed.n_words", F.lit(0), lambda acc, n_words: acc + n_words
            ).alias("n_words"),
        )
    )


def apply_quality_rules(
    documents: DataFrame,
    host_col: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_documents: int = 4,
    max_share: float = 0.0,
    min_kept_share: float = 0.5,
) -> DataFrame:
    """Add ``text_metrics`` columns, boilerplate-free text and quality flags to each document.

    A line is boilerplate for a host if it appears in more than ``max_documents`` of that host's documents, regardless
    of host size. A positive ``max_share`` exempts lines that appear in at most that fraction of them, which raises the
    threshold for larger hosts. ``clean_text`` is the text with boilerplate removed; ``n_removed_lines`` and
    ``n_kept_words`` count the lines removed and the words remaining. ``base_failed`` flags texts with fewer than
    ``min_words`` words or more than ``max_repeat_percent`` percent repeated words. ``kept`` is false for those texts
    and for documents that retain less than ``min_kept_share`` of their words.

    Null text is treated as empty and fails. Null hosts form their own group. Rows with the same id and text count as
    one document and get the same result; a null id is treated like any other id. Long texts are not truncated.
    Other columns pass through unless an output column of the same name overwrites them. Empty input gives empty output.
    """
    metrics_col = unique_column_name(documents, "_measures")
    metrics = F.col(metrics_col)

    def build_output_columns(removed: Column) -> dict[str, Column]:
        metric_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        is_repetitive = (
            100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < min_words) | is_repetitive
        n_kept_words = metrics.n_words - F.coalesce(removed.n_words, F.lit(0))
        return {name: metrics[name] for name in metric_names} | {
            "base_failed": base_failed,
            "kept": ~base_failed & (n_kept_words >= min_kept_share * metrics.n_words),
            "n_removed_lines": F.coalesce(
                F.array_size(removed.line_numbers), F.lit(0)
            ).cast("long"),
            "n_kept_words": n_kept_words,
            "clean_text": remove_lines(text_or_empty(), removed.line_numbers),
        }

    boilerplate = find_frequent_lines(documents, host_col, max_documents, max_share)
    return annotate(
        documents.withColumn(metrics_col, text_metrics(text_or_empty())),
        boilerplate,
        build_output_columns,
    ).drop(metrics_col)
