import zlib
from collections import Counter, defaultdict

import pytest

from casecast.llm.queries import shard_assignments
from casecast.llm.sharding import assign_shards, write_shards
from casecast.llm.tables import load
from tests.building import make_df
from tests.llm.corpus import collect_by_id, make_documents_df, with_conflicting_columns


def _group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_query_balances_shard_sizes_and_colocates_duplicates(spark, sample_dir):
    assignments = collect_by_id(shard_assignments(spark, sample_dir))
    texts = {
        row.doc_id: row.text.encode()
        for row in load(spark, sample_dir, "documents").collect()
    }
    assert {doc_id: row[1:3] for doc_id, row in assignments.items()} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    shard_sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in _group_by_shard(assignments.values()).values()
    ]
    assert len(shard_sizes) == 16
    assert max(abs(size - sum(shard_sizes) / 16) for size in shard_sizes) <= max(
        row.size for row in assignments.values()
    )
    assert len(
        {(text, assignments[doc_id].shard) for doc_id, text in texts.items()}
    ) == len(set(texts.values()))


def test_grid_is_partitioned_into_square_shards_of_target_size():
    grid = [
        (16 * x + y, "nine byte", x, y * 1000.0) for x in range(16) for y in range(16)
    ]
    documents_df = make_df(grid, "doc_id bigint, text string, x int, y double")
    shards = _group_by_shard(
        assign_shards(documents_df, ["x", "y"], target_bytes=160).collect()
    )
    assert [
        (len({row.x for row in shard_rows}), len({row.y for row in shard_rows}))
        for shard_rows in shards.values()
    ] == [(4, 4)] * 16


def test_skewed_input_is_sharded_evenly_regardless_of_partitioning():
    documents_df = make_documents_df(
        (n, "same" if n % 2 else f"{n:04}", "hot" if n % 10 else "cold")
        for n in range(3_000)
    )
    rows, repartitioned_rows = (
        sorted(assign_shards(df, ["source"], n_shards=6).collect())
        for df in (documents_df, documents_df.repartition(7))
    )
    assert rows == repartitioned_rows
    assert [
        len(shard_rows) for shard_rows in _group_by_shard(rows).values()
    ] == pytest.approx([500] * 6, abs=10)


def test_write_shards_preserves_edge_case_rows(spark, at):
    rows = [
        (1, None, None),
        (2, "", float("nan")),
        (None, "é", float("inf")),
        (None, "é", float("inf")),
    ]
    rows += [(3, "x" * 2_000_000, -1.0), (4, "y", 1e300)]
    documents_df = with_conflicting_columns(
        make_df(rows, "doc_id bigint, text string, keys double"),
        "shard",
        "slot",
        "_part",
        "count",
    )
    write_shards(
        assign_shards(documents_df, ["keys", "size"], n_shards=3), at("shards")
    )
    written_rows = spark.read.parquet(at("shards")).collect()
    assert Counter(row[:2] for row in written_rows) == Counter(row[:2] for row in rows)
    assert set(_group_by_shard(written_rows)) <= {0, 1, 2} and {
        row["_part"] for row in written_rows
    } == {"own"}


def test_assign_shards_handles_empty_input():
    assert (
        assign_shards(
            make_documents_df([]), ["n_chars", "source"], n_shards=4
        ).collect()
        == []
    )
