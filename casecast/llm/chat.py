"""Format conversations as token id sequences with a loss mask."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casecast.llm.chat_template import ChatCodec, ChatTemplate
from casecast.llm.columns import integer_divide
from casecast.llm.words import valid_utf8_text
from casecast.session import register_pickle_by_value

# Unique key of a sequence, and the sort order of the sequences within a conversation.
SEQUENCE_KEY = ["conv_id", "section", "part"]
SEQUENCE_SCHEMA = "conv_id bigint, section bigint, part int, complete boolean"
UNNUMBERED_SECTION = (1 << 63) - 1

BATCH_SIZE = 1 << 20
DIGEST_ROW_SIZE = 160


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    sized_rows: Iterable[tuple[int, tuple]], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Convert ``(size, row)`` pairs to Arrow record batches with a total size of about ``BATCH_SIZE`` each."""
    arrow_schema = to_arrow_schema(schema)
    for rows in _chunk_by_size(sized_rows, BATCH_SIZE):
        yield pa.record_batch(
            [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*rows), arrow_schema.types)
            ],
            arrow_schema,
        )


def _chunk_by_size(
    sized_items: Iterable[tuple[int, object]], max_size: int
) -> Iterator[list]:
    """Group items into chunks with a total size of at most ``max_size``. An oversized item gets its own chunk."""
    chunk, chunk_size = [], 0
    for size, item in sized_items:
        if chunk and chunk_size + size > max_size:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(item)
        chunk_size += size
    if chunk:
        yield chunk


def _partition_by_section(turns: DataFrame, section_turns: int) -> DataFrame:
    """Repartition and sort turns by section. The ``alone`` column flags single-section conversations."""
    section = F.coalesce(
        integer_divide(F.col("turn"), section_turns), F.lit(UNNUMBERED_SECTION)
    ).alias("section")
    # Cast both fields to nullable to match the other side of the join; a mismatch would shuffle the text again.
    section_key = (
        F.struct("conv_id", section)
        .cast("struct<conv_id: bigint, section: bigint>")
        .alias("place")
    )
    role = F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role")
    keyed_turns = turns.select(section_key, "turn", role, valid_utf8_text())
    first_sections = (
        keyed_turns.select("place.*")
        .groupBy("conv_id")
        .agg(
            F.min("section").alias("first"),
            (F.min("section") == F.max("section")).alias("alone"),
        )
        .select(
            F.struct("conv_id", F.col("first").alias("section")).alias("place"), "alone"
        )
    )
    return (
        keyed_turns.repartition("place")
        .join(first_sections.hint("merge"), "place", "left")
        .sortWithinPartitions("place", "turn", "role", "text")
        .select(
            "place.*", F.coalesce("alone", F.lit(False)).alias("alone"), "role", "text"
        )
    )


def format_conversations(
    turns: DataFrame,
    tokenizer: tiktoken.Encoding,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 1024,
    max_chars: int = 1 << 20,
) -> DataFrame:
    """Tokenize turns (``conv_id``, ``turn``, ``role``, ``text``) into sequences with ``token_ids`` and ``loss_mask``.

    A conversation usually fits in one sequence, which is marked ``complete``. Oversized conversations are split at
    turn boundaries without truncation: each range of ``section_turns`` turn numbers is a ``section`` that can run in
    a separate task, and a section is split into a new ``part`` whenever it would exceed ``max_chars``.

    Null texts and roles are treated as empty strings. Turns with a null turn number go in a separate, final section.
    Ties are ordered by role and text, and duplicate rows are kept as repeated turns. Null ids form one conversation.
    A single turn is never split. Other columns are ignored. Empty input produces empty output.
    """
    schema = StructType.fromDDL(
        f"{SEQUENCE_SCHEMA}, token_ids array<int>, loss_mask array<boolean>"
    )
    broadcast_tokenizer = turns.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, tuple]]:
        codec = ChatCodec(template, broadcast_tokenizer.value)
        for (conv_id, section, is_only_section), rows in groupby(
            _iter_rows(batches), itemgetter(0, 1, 2)
        ):
            parts = _chunk_by_size(
                ((len(role) + len(text) + 1, (role, text)) for *_, role, text in rows),
                max_chars,
            )
            for part, (part_turns, next_part) in enumerate(
                pairwise(chain(parts, [None]))
            ):
                tokens, mask = codec.assemble(part_turns)
                yield len(tokens), (
                    conv_id,
                    section,
                    part,
                    is_only_section and part == 0 and not next_part,
                    tokens,
                    mask,
                )

    register_pickle_by_value()
    return _partition_by_section(turns, section_turns).mapInArrow(
        lambda batches: _to_record_batches(encode_batches(batches), schema), schema
    )


def decode_sequences(
    sequences: DataFrame,
    tokenizer: tiktoken.Encoding,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode sequences into their ``formatted`` text, their ``turns`` and the ``loss_text`` selected by the mask."""
    result_fields = "formatted string, turns array<struct<role: string, text: string>>, loss_text string"
    schema = StructType.fromDDL(f"{SEQUENCE_SCHEMA}, {result_fields}")
    broadcast_tokenizer = sequences.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, tuple]]:
        codec = ChatCodec(template, broadcast_tokenizer.value)
        for batch in batches:
            arrays = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("token_ids", "loss_mask")
            )
            for metadata, tokens, mask in zip(
                _iter_rows([batch.select([*SEQUENCE_KEY, "complete"])]), *arrays
            ):
                yield len(tokens), (*metadata, *codec.read(tokens, mask))

    register_pickle_by_value()
    encoded = sequences.select(*SEQUENCE_KEY, "complete", "token_ids", "loss_mask")
    return encoded.mapInArrow(
        lambda batches: _to_record_batches(decode_batches(batches), schema), schema
    )


def _digest(
    sequences: Iterable[tuple[bool, int, str, int, str, int]],
) -> tuple[int, str, int, str, int]:
    """Sum a conversation's counts and hash its turn text and loss text. Complete sequences arrive already hashed."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    total_turns = 0
    total_loss_chars = 0
    total_formatted_chars = 0
    for (
        complete,
        n_turns,
        turns_payload,
        loss_chars,
        loss_payload,
        formatted_chars,
    ) in sequences:
        if complete:
            return n_turns, turns_payload, loss_chars, loss_payload, formatted_chars
        turns_hash.update(turns_payload.encode())
        loss_hash.update(loss_payload.encode())
        total_turns += n_turns
        total_loss_chars += loss_chars
        total_formatted_chars += formatted_chars
    return (
        total_turns,
        turns_hash.hexdigest(),
        total_loss_chars,
        loss_hash.hexdigest(),
        total_formatted_chars,
    )


def digest_conversations(decoded: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests to audit ``decode_sequences`` output against its source.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. A ``complete`` sequence is
    hashed map-side, so its text is not shuffled. Hashing is order-dependent, so the sequences of an oversized
    conversation stream through a single task, which holds one of them in memory at a time.
    """
    result_fields = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    schema = StructType.fromDDL(f"conv_id bigint, {result_fields}")

    def digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, tuple]]:
        for conv_id, rows in groupby(_iter_rows(batches), itemgetter(0)):
            yield DIGEST_ROW_SIZE, (conv_id, *_digest(row[1:] for row in rows))

    def digest_if_complete(text: Column) -> Column:
        return F.when(F.col("complete"), F.sha2(text, 256)).otherwise(text)

    newline = F.lit("\n")
    turns_text = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
        ),
        "",
    )
    audit_columns = [
        F.size("turns").alias("n_turns"),
        digest_if_complete(turns_text).alias("said"),
        F.length("loss_text").alias("loss_chars"),
        digest_if_complete(F.col("loss_text")).alias("trained"),
        F.length("formatted").alias("formatted_chars"),
    ]
    register_pickle_by_value()
    return (
        decoded.select(*SEQUENCE_KEY, "complete", *audit_columns)
        .repartition("conv_id")
        .sortWithinPartitions(*SEQUENCE_KEY)
        .drop("section", "part")
        .mapInArrow(
            lambda batches: _to_record_batches(digest_batches(batches), schema), schema
        )
    )
