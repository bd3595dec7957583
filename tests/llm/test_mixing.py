from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casecast.llm import mixing
from casecast.llm.queries import source_mix
from casecast.llm.tables import load
from tests.building import make_df
from tests.llm.corpus import (
    make_documents_df,
    uses_python_workers,
    with_conflicting_columns,
    words_of,
)


def _make_weights_df(*pairs):
    return make_df(pairs, "source string, weight double")


def _make_numbered_text(doc_id: int, n_words: int) -> str:
    return " ".join(f"{doc_id}.{position}" for position in range(n_words))


def _compute_target_sizes(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        tokens_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source
            for source in sizes.keys() - capped
            if weights[source] * tokens_per_weight > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: min(weights[source] * tokens_per_weight, 3 * sizes[source])
                for source in sizes
            }
        capped |= over_cap


def test_query_meets_token_target_for_each_source(spark, sample_dir):
    sizes, sampled_tokens = Counter(), Counter()
    for row in load(spark, sample_dir, "documents").collect():
        sizes[row.source] += len(words_of(row.text))
    targets = _compute_target_sizes(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))},
    )
    result = source_mix(spark, sample_dir)
    for row in result.collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 3 * row.size
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == pytest.approx(targets, abs=0.5)
    assert not uses_python_workers(result)


def test_permutations_are_bijective_and_differ_by_key(spark):
    sizes = spark.range(1).select(F.explode(F.lit([1, 2, 7, 1000])).alias("n"))
    indexed = sizes.select(
        "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("index")
    )
    rows = indexed.select(
        "n", *(mixing.permute(F.col("index"), F.col("n"), F.lit(key)) for key in (1, 2))
    ).collect()
    for size in (1, 2, 7, 1000):
        first_perm, second_perm = zip(*(row[1:] for row in rows if row.n == size))
        assert sorted(first_perm) == sorted(second_perm) == list(range(size))
    assert (
        abs(np.corrcoef([range(1000), first_perm, second_perm]) - np.eye(3)).max()
        < 0.12
    )


def test_blocks_are_packed_shuffled_and_independent_of_partitioning():
    documents = make_documents_df(
        (n, _make_numbered_text(n, 20 + n), "abbb"[n % 4]) for n in range(200)
    )
    mixes = [
        mixing.mix_sources(
            df, _make_weights_df(("a", 1), ("b", 1)), block_tokens=8, shard_blocks=40
        )
        for df in (documents, documents.repartition(5))
    ]
    blocks, repartitioned_blocks = (
        sorted(mixing.build_token_blocks(mix, documents).collect()) for mix in mixes
    )
    assert blocks == repartitioned_blocks
    assert [block[:2] for block in blocks] == [
        divmod(index, 40) for index in range(len(blocks))
    ]
    assert sum(len(block.tokens) != 8 for block in blocks) <= 4

    token_counts = {
        source: Counter(
            word for block in blocks if block.source == source for word in block.tokens
        )
        for source in "ab"
    }
    assert [token_counts[source].total() for source in "ab"] == [11_950, 11_950]
    assert (
        set(token_counts["a"].values()),
        len(token_counts["a"]),
        set(token_counts["b"].values()),
    ) == ({2, 3}, 5_900, {1})
    blocks_per_shard = np.bincount(
        [block.shard for block in blocks if block.source == "a"]
    )[:-1]
    assert 0.5 < blocks_per_shard.var() / (40 * 0.5 * 0.5) < 1.6


def test_mixes_edge_case_rows_as_whole_or_partial_documents():
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "p  q\n", None),
        (None, "p  q\n", None),
        (3, _make_numbered_text(3, 50_000), "a"),
    ]
    documents = with_conflicting_columns(
        make_documents_df([*rows, (4, "no weight", "c"), (5, "", "d")]),
        "stop",
        "row",
        "origin",
    )
    mix = mixing.mix_sources(
        documents,
        _make_weights_df(("a", 1), (None, 1), (None, 8), ("d", 1), ("unused", 1)),
        volume=0.5,
    )
    token_usage = sorted(
        (row.size, row.target, row.taken)
        for row in mixing.compute_token_usage(mix).collect()
    )
    assert token_usage == [
        (0, 0, 0),
        (0, 24_991, 0),
        (0, 24_991, 0),
        (2, 0, 0),
        (2, 12, 6),
        (2, 12, 6),
        (50_000, 24_991, 24_991),
    ]

    mixed_df = mixing.build_mixed_documents(mix, documents)
    *full_texts, excerpt = sorted((row.text for row in mixed_df.collect()), key=len)
    assert (mixed_df.columns, full_texts) == (documents.columns, ["p  q\n"] * 6)
    positions = [int(word.split(".")[1]) for word in excerpt.split()]
    assert len(positions) == 24_991 and positions == sorted(set(positions))


def test_cycled_weights_orders_sources_by_code_point_with_nulls_last():
    documents = make_documents_df(
        (0, "", source) for source in (None, "b", "B", "é", "a", "b")
    )
    assert dict(mixing.cycled_weights(documents, [5, 2, 1]).collect()) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_handles_empty_input():
    assert (
        mixing.compute_token_usage(
            mixing.mix_sources(make_documents_df([]), _make_weights_df())
        ).collect()
        == []
    )
