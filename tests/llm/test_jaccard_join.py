import random
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest

from casecast.llm.components import connected_components
from casecast.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    group_by_tile,
    jaccard_join,
)
from casecast.llm.jaccard_tiles import min_agreements, find_candidate_pairs, posterior
from casecast.llm.queries import near_duplicates
from casecast.llm.tables import load
from casecast.session import overridden
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def _brute_force_clusters(rows) -> list[tuple]:
    words_by_id = {row[0]: words_of(row[1].lower()) for row in rows}
    shingles = {
        n: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for n, words in words_by_id.items()
    }
    clusters, degrees = {n: {n} for n in shingles}, dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        if 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            degrees[left] += 1
            degrees[right] += 1
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return [(n, min(clusters[n]), degrees[n]) for n in shingles]


def test_query_matches_brute_force(spark, sample_dir):
    expected = _brute_force_clusters(load(spark, sample_dir, "documents").collect())
    assert_rows_equal(near_duplicates(spark, sample_dir).drop("n_copies"), expected)


def test_finds_all_edges_of_large_cluster_and_chain_across_tiles():
    rng = random.Random(0)
    base_words = generate_text(0, 150).split()
    chain_words = generate_text(1, 500).split()
    texts = [
        " ".join(f"v{n}" if rng.random() < 0.012 else word for word in base_words)
        for n in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 400, 10)]
    texts += [" ".join(chain_words[401:495]), texts[-1].upper(), generate_text(2, 80)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    joined_df = jaccard_join(make_documents_df(rows), JoinSettings(block_texts=16))
    assert_rows_equal(joined_df.drop("n_copies"), _brute_force_clusters(rows))


def test_tiles_of_large_group_are_partitioned_evenly(spark):
    tiles = combinations_with_replacement([(7, part) for part in range(8)], 2)
    block_type = "struct<leader: bigint, part: bigint>"
    tiles_df = spark.createDataFrame(
        list(zip(tiles)), f"tile struct<low: {block_type}, high: {block_type}>"
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "18"}):
        partition_ids = (
            group_by_tile(tiles_df).count().selectExpr("spark_partition_id() AS number")
        )
        assert_rows_equal(
            partition_ids.groupBy("number").count(),
            [(partition_id, 2) for partition_id in range(18)],
        )


def test_handles_edge_case_rows():
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a b"),
        (5, "A\nb"),
        (5, "A\nb"),
        (6, "a b c"),
        (None, "x"),
        (7, "x"),
    ]
    rows += [
        (8, long_text),
        (9, f"{generate_text(2, 9_000)} {long_text}"),
        (10, f"{long_text} {generate_text(3, 90_000)}"),
    ]
    documents = with_conflicting_columns(
        make_documents_df(rows), "class_id", "root", "tile"
    )
    expected = [(n, n, 0, 1) for n in (1, 2, 3, 6, 10)] + [
        (n, 4, 2, 3) for n in (4, 5, 5)
    ]
    assert_rows_equal(
        jaccard_join(documents),
        [*expected, (None, None, 1, 2), (7, None, 1, 2), (8, 8, 1, 1), (9, 8, 1, 1)],
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "root"),
        [(n, "own") for n in (1, 2, 3, 4, 6, None, 8, 10)],
    )


def test_handles_empty_input():
    assert jaccard_join(make_documents_df([])).collect() == []


def test_posterior_matches_beta_distribution_tail():
    rates = np.linspace(0, 1, 200_001)
    density = rates**24 * (1 - rates) ** 8
    assert posterior(24, 32, 0.8) == pytest.approx(
        density[rates >= 0.8 + 0.2 / 256].sum() / density.sum(), abs=1e-4
    )


def test_pruning_drops_dissimilar_and_intra_block_pairs():
    sketches = np.zeros((4, 160), np.uint8)
    sketches[1, ::4], sketches[2, ::2], sketches[3, :22] = 1, 2, 3
    thresholds = min_agreements(160, 0.8, 5e-6)
    assert np.transpose(
        find_candidate_pairs(np.zeros(4), sketches, thresholds)
    ).tolist() == [[0, 1]]
    assert (
        np.transpose(
            find_candidate_pairs(np.array([0, 0, 1, 1]), sketches, thresholds)
        ).tolist()
        == []
    )


def test_connected_components_of_shuffled_path_and_star_graphs():
    path = random.Random(0).sample(range(12), 12)
    edges = [*zip(path, path[1:]), *((99, n) for n in range(50, 60)), (70, 70)]
    expected = [(n, 0) for n in range(1, 12)] + [(n, 50) for n in (*range(51, 60), 99)]
    assert_rows_equal(connected_components(make_df(edges, "a int, b int")), expected)
