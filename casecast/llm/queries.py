"""Queries that run each operator with its production parameters on the text tables in a data directory.

Where part of a result can be expressed in SQL, the query has a DuckDB reference statement that tests compare it with.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.llm import (
    chat,
    decontamination,
    html_extraction,
    line_dedup,
    mixing,
    pii,
    quality,
    sharding,
    toxicity,
)
from casecast.llm.chat_template import load_tokenizer
from casecast.llm.columns import text_or_empty
from casecast.llm.jaccard_join import jaccard_join
from casecast.llm.pii_examples import generate_examples
from casecast.llm.tables import load

SOURCE_WEIGHTS = [5, 2, 1]
N_SHARDS = 16


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, per-source boilerplate removal counts and quality flags."""
    annotated = quality.apply_quality_rules(load(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return annotated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "n_removed_lines", "n_kept_words"
    )


TEXT_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS content
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
twins AS (FROM windows WHERE content IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM twins, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 hash of the spans matched by strict rules."""
    detector = pii.train_detector(generate_examples(spark))
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.redact(load(spark, data_dir, "documents"), detector).select(
        "doc_id",
        *map(count_rule_spans, ("email", "ip", "card", "phone")),
        F.sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def weighted_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix with the same word count as the corpus, cycling the weights 5, 2 and 1 across sources."""
    return mixing.mix_sources(
        documents, mixing.cycled_weights(documents, SOURCE_WEIGHTS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix uses from each document."""
    return mixing.compute_token_usage(weighted_mix(load(spark, data_dir, "documents")))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels table, excluding the holdout set."""
    train_labels = load(spark, data_dir, "labels").filter(~toxicity.is_held_out())
    return toxicity.train(load(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the ``start:end`` offsets of its toxic sentences."""
    scored = toxicity.score_toxicity(
        load(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    sentence_offsets = F.transform(
        "sentences", lambda sentence: F.concat_ws(":", sentence.start, sentence.end)
    )
    return scored.select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(sentence_offsets, ",").alias("offending_sentences"),
    )


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations, decode their token ids and hash the result for round-trip validation."""
    tokenizer = load_tokenizer()
    return chat.digest_conversations(
        chat.decode_sequences(chat.format_conversations(turns, tokenizer), tokenizer)
    )


CONVERSATION_DIGESTS_SQL = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS answered
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(answered) AS loss_chars, sha256(answered) AS loss_sha256
FROM joined
"""


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards by language and length, which are the same for duplicate texts."""
    sharded = sharding.assign_shards(
        load(spark, data_dir, "documents"), ["lang", "n_chars"], n_shards=N_SHARDS
    )
    return sharded.select(
        "doc_id",
        sharding.size_in_bytes().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a hash of the remaining text."""
    deduplicated = line_dedup.deduplicate_lines(load(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, containment score and matching benchmark item ids."""
    flagged = decontamination.flag_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("items")
    return flagged.select("doc_id", "contaminated", "containment", item_ids)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, using weights fitted on pages whose markup identifies the article."""
    pages = load(spark, data_dir, "pages")
    weights = html_extraction.fit_weights(html_extraction.label_by_markup(pages))
    extracted = html_extraction.extract_main_text(pages, weights)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join(load(spark, data_dir, "documents"))
