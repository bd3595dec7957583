"""Mix sources according to target weights, in fixed-size token blocks. A token is a word.

Each source's documents are concatenated and split into blocks. The slots of the output shards are assigned to the
sources, and a source's slots are mapped to its blocks by a different permutation in each epoch.
Planning uses only position arithmetic, so no text is shuffled until the blocks are filled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.llm.columns import (
    WORD_PATTERN,
    bind,
    document_key,
    find_matches,
    integer_divide,
    text_or_empty,
)
from casecast.operators.ordering import running_totals
from casecast.operators.skew import join_lookup
from casecast.session import shuffle_partitions
from casecast.sources.files import materialize

SHUFFLE_ROUNDS = 48
TICKETS_PER_ROW = 4096

# Unique key of a corpus row, even among duplicates: ``stop`` is the row's end offset within its source.
PACKED_ROW = ["document", "origin", "stop"]


class MixPlan(NamedTuple):
    """The sampling plan for a data mixture.

    ``documents`` holds the corpus rows without text, and ``sources`` holds each source's size and ``target``. Each row
    of ``pieces`` places ``n_tokens`` tokens of a document, starting at ``first_token``, at ``offset`` in the block
    identified by ``shard`` and ``slot``, for the given ``epoch`` of its source.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def _source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join and grouping key."""
    return F.struct("source").alias("origin")


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and works for any size.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def cycled_weights(documents: DataFrame, weights: list[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order of source, nulls last."""
    sources = documents.select("source").distinct()
    ranked = running_totals(sources, [F.asc_nulls_last("source")], {"place": F.lit(1)})
    return ranked.select(
        "source",
        F.lit(weights)[((F.col("place") - 1) % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def _allocate_token_targets(
    sources: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    limit = F.col("source_size") * max_epochs
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * tokens_per_weight >= limit
        budget = volume * F.sum("source_size") - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= tokens_per_weight:
            return sources.withColumn(
                "target",
                F.least(F.col("weight") * tokens_per_weight, limit.cast("double")),
            )
        tokens_per_weight = next_rate


def _count_blocks(n_tokens: Column, block_tokens: int) -> Column:
    return integer_divide(n_tokens + block_tokens - 1, block_tokens)


def _assign_slots(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the ``slots`` assigned to each source in each ``shard``.

    Each block that a source must supply gets a sequential id (``ticket``), and the ids are permuted across the slots.
    Per-shard counts are therefore multinomial, conditional on the totals meeting the targets, which independent
    sampling would miss.
    """
    quota, size = F.col("quota"), F.col("source_size")
    n_blocks = integer_divide(quota, size) * _count_blocks(
        size, block_tokens
    ) + _count_blocks(quota % size, block_tokens)
    quotas = sources.select(
        "origin", size, F.round("target").cast("long").alias("quota")
    ).filter(quota > 0)
    id_ranges = running_totals(
        quotas.withColumn("owed", n_blocks), ["origin"], {"tickets": F.col("owed")}
    )

    last_id = F.col("tickets") - 1
    chunk_starts = F.sequence(
        F.col("tickets") - F.col("owed"), last_id, F.lit(TICKETS_PER_ROW)
    )
    ids = F.sequence("bundle", F.least(F.col("bundle") + TICKETS_PER_ROW - 1, last_id))
    return (
        id_ranges.withColumn("bundle", F.explode(chunk_starts))
        .repartition(shuffle_partitions(sources.sparkSession), "bundle")
        .withColumn("ticket", F.explode(ids))
        .withColumn(
            "position", permute(F.col("ticket"), F.col("tickets_total"), F.lit(seed))
        )
        .groupBy(
            "origin",
            "source_size",
            "quota",
            integer_divide(F.col("position"), shard_blocks).alias("shard"),
        )
        .agg(
            F.sort_array(
                F.collect_list((F.col("position") % shard_blocks).cast("int"))
            ).alias("slots")
        )
    )


def _sample_blocks(
    slot_assignments: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Return each slot's ``epoch``, ``block`` and token capacity (``room``) under the source's quota.

    A source's last block may be partial. It is sampled last in every epoch, so all preceding blocks have known sizes.
    """
    size = F.col("source_size")
    block_size = F.lit(block_tokens)
    n_blocks = _count_blocks(size, block_tokens)
    draw_totals = running_totals(
        slot_assignments, ["shard"], {"drawn": F.size("slots")}, within=["origin"]
    )
    draw_index = F.col("first_draw") + F.col("pos")
    epoch = integer_divide(draw_index, n_blocks)
    epoch_offset = draw_index % n_blocks
    n_full = integer_divide(size, block_tokens)
    block = F.when(
        epoch_offset < n_full, permute(epoch_offset, n_full, F.col("key") + epoch)
    ).otherwise(epoch_offset)
    return (
        draw_totals.withColumns(
            {
                "first_draw": F.col("drawn") - F.size("slots"),
                "key": F.hash("origin", F.lit(seed)),
            }
        )
        .select(
            "origin",
            size,
            "quota",
            "shard",
            "first_draw",
            "key",
            F.posexplode("slots").alias("pos", "slot"),
        )
        .select(
            "origin",
            "shard",
            "slot",
            epoch.cast("int").alias("epoch"),
            block.alias("block"),
            F.least(
                block_size, F.col("quota") - epoch * size - epoch_offset * block_size
            ).alias("room"),
        )
    )


def _split_at_block_boundaries(packed: DataFrame, block_tokens: int) -> DataFrame:
    """Split the packed documents at block boundaries, returning one row per document and block."""
    start = F.col("stop") - F.col("size")
    stop = F.col("stop")
    blocks = F.sequence(
        integer_divide(start, block_tokens), integer_divide(stop - 1, block_tokens)
    )
    block_start = F.col("block") * block_tokens
    piece_start = F.greatest(start, block_start)
    return (
        packed.filter(F.col("size") > 0)
        .withColumn("block", F.explode(blocks))
        .select(
            *PACKED_ROW,
            "block",
            (piece_start - start).cast("int").alias("first_token"),
            (piece_start - block_start).cast("int").alias("offset"),
            (stop - piece_start).alias("available"),
        )
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mixture of ``volume`` times the corpus token count, sampling each ``source`` according to its ``weight``.

    Each source is used for at most ``max_epochs`` epochs and contributes exactly its target, rounded to a whole token.
    Its blocks are full, except for the last of each epoch and the last overall. The plan is deterministic given the
    rows and the seed.

    A null or empty text has no tokens and is never sampled; a long text spans many blocks. Null is a valid source. A
    source without a positive weight contributes nothing, and multiple weights for a source are summed. Duplicate rows
    and rows with null ids count as separate documents. Other columns are ignored. Empty input produces an empty plan.
    """
    size = (
        F.size(find_matches(text_or_empty(), WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = materialize(documents.select(document_key(), _source_key(), size), "sizes")
    order = [F.xxhash64("document", F.lit(seed)), "document"]
    packed = materialize(
        running_totals(sizes, order, {"stop": F.col("size")}, ["origin"]).drop(
            "stop_total"
        ),
        "packed",
    )

    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    source_weights = weights.select(
        _source_key(), F.lit(0).alias("size"), weight.alias("weight")
    )
    combined = source_weights.union(sizes.select("origin", "size", F.lit(0.0)))
    totals = combined.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    )
    sources = _allocate_token_targets(
        materialize(totals, "sources"), volume, max_epochs
    )

    sampled_blocks = _sample_blocks(
        _assign_slots(sources, block_tokens, shard_blocks, seed), block_tokens, seed
    )
    n_tokens = (
        F.least("available", F.col("room") - F.col("offset"))
        .cast("int")
        .alias("n_tokens")
    )
    # Force a sort-merge join: Spark estimates the size from the few pre-explode rows and would broadcast this side.
    pieces = (
        sampled_blocks.hint("merge")
        .join(_split_at_block_boundaries(packed, block_tokens), ["origin", "block"])
        .filter(F.col("offset") < F.col("room"))
        .select(
            "shard", "slot", "offset", "epoch", *PACKED_ROW, "first_token", n_tokens
        )
    )
    return MixPlan(packed, sources, pieces)


def compute_token_usage(plan: MixPlan) -> DataFrame:
    """Return each corpus row's ``size``, its source's size and ``target``, and its tokens ``taken`` over all epochs."""
    token_usage = plan.pieces.groupBy(*PACKED_ROW).agg(F.sum("n_tokens").alias("taken"))
    return (
        join_lookup(plan.documents, plan.sources, ["origin"])
        .join(token_usage, PACKED_ROW, "left")
        .fillna({"taken": 0})
        .select(
            "document.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )
    )


def _join_documents(plan_rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each plan row to its corpus row, which is added as the struct column ``row``."""
    join_keys = ["document", "origin"]
    rows = documents.select(
        document_key(), _source_key(), F.struct("*").alias("row")
    ).dropDuplicates(join_keys)
    return plan_rows.join(rows, join_keys)


def _slice_tokens(piece: Column, tokens: Column) -> Column:
    return F.slice(tokens, piece.first_token + 1, piece.n_tokens)


def build_token_blocks(plan: MixPlan, documents: DataFrame) -> DataFrame:
    """Build the training blocks: one row per ``shard`` and ``slot``, with the block's ``source`` and ``tokens``."""
    pieces_agg = F.collect_list(
        F.struct("shard", "slot", "offset", "first_token", "n_tokens")
    ).alias("pieces")

    def attach_tokens(tokens: Column) -> Column:
        return F.transform(
            "pieces",
            lambda piece: piece.withField("tokens", _slice_tokens(piece, tokens)),
        )

    return (
        _join_documents(
            plan.pieces.groupBy(*PACKED_ROW).agg(pieces_agg),
            documents.select("doc_id", "source", "text"),
        )
        .select(
            "origin.source",
            F.inline(
                bind(find_matches(F.col("row.text"), WORD_PATTERN), attach_tokens)
            ),
        )
        .groupBy("shard", "slot", "source")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("offset", "tokens"))).tokens
            ).alias("tokens")
        )
    )


def build_mixed_documents(plan: MixPlan, documents: DataFrame) -> DataFrame:
    """Build the mixture as documents: one row, with all original columns, per epoch in which a document is sampled.

    If an epoch samples only some of a document's blocks, ``text`` holds just those words, with the original whitespace.
    """
    pieces_agg = F.sort_array(
        F.collect_list(F.struct("first_token", "n_tokens"))
    ).alias("pieces")
    doc_epochs = plan.pieces.groupBy(*PACKED_ROW, "epoch").agg(
        pieces_agg, F.sum("n_tokens").alias("taken")
    )

    def concat_pieces(tokens: Column) -> Column:
        return F.concat_ws(
            "",
            F.flatten(
                F.transform("pieces", lambda piece: _slice_tokens(piece, tokens))
            ),
        )

    text = F.col("row.text")
    words_with_whitespace = find_matches(text, rf"{WORD_PATTERN}[\x20\x09-\x0D]*")
    sampled_text = F.when(F.col("taken") == F.col("size"), text).otherwise(
        bind(words_with_whitespace, concat_pieces)
    )
    rows = _join_documents(doc_epochs.join(plan.documents, PACKED_ROW), documents)
    return rows.select(F.inline(F.array(F.col("row").withField("text", sampled_text))))
