"""Tests shard assignment against an in-memory k-d tree, and shard balance under source or text skew."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from clickloom.llm.sharding import assign_shards, write_shards
from clickloom.llm.tasks import store
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.rows import table_of


def tree_leaves(
    rows: list[tuple], num_leaves: int, extents: dict[int, float]
) -> list[list[tuple]]:
    """Partition (doc_id, text, x, y) rows into k-d tree leaves. Assumes no tied coordinates."""
    if num_leaves == 1:
        return [rows]
    axis = max(extents, key=lambda axis: axis_range(rows, axis) / extents[axis])
    rows, num_left = sorted(rows, key=lambda row: row[axis]), num_leaves // 2
    sizes = [len(row[1]) + 1 for row in rows]
    split = sum(
        sum(sizes[:i]) + size / 2 <= sum(sizes) / num_leaves * num_left
        for i, size in enumerate(sizes)
    )
    return tree_leaves(rows[:split], num_left, extents) + tree_leaves(
        rows[split:], num_leaves - num_left, extents
    )


def axis_range(rows: list[tuple], axis: int) -> float:
    return max(row[axis] for row in rows) - min(row[axis] for row in rows)


def test_shards_match_kd_tree_leaves(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            random_text(doc_id, rng.randint(3, 60)),
            rng.gauss(0, 1),
            rng.expovariate(0.01),
        )
        for doc_id in range(400)
    ]
    target_bytes = sum(len(row[1]) + 1 for row in rows) * 2 // 9
    assignments_df = assign_shards(
        table_of(spark, "doc_id long, text string, x double, y double", *rows),
        ["x", "y"],
        target_bytes,
    )
    leaves = tree_leaves(rows, 5, {axis: axis_range(rows, axis) for axis in (2, 3)})
    expected = [
        (row[0], shard, slot)
        for shard, leaf in enumerate(leaves)
        for slot, row in enumerate(sorted(leaf))
    ]
    assert_rows(assignments_df.select("doc_id", "shard", "slot"), *expected)


def test_splits_skewed_source_and_text_but_colocates_small_groups(spark, tmp_path):
    texts = [
        random_text(0, 20) if doc_id % 3 == 0 else random_text(doc_id // 3 + 1, 20)
        for doc_id in range(900)
    ]
    rows = [
        (doc_id, text, ["hot", "hot", None, "a", "b"][doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    docs_df = table_of(
        spark,
        "doc_id long, text string, source string",
        *rows,
        (None, None, None),
        *rows[1:2],
    )
    docs_df = docs_df.withColumns(
        {"shard": lit("mine"), "size": lit("mine"), "point": lit(float("nan"))}
    )
    assignments_df = store(
        assign_shards(docs_df, ["source", "point"], shards=4), "placement"
    )

    sizes = Counter()
    slots = defaultdict(dict)
    shards_by_hash = defaultdict(set)
    for row in assignments_df.collect():
        sizes[row.shard] += row.size
        slots[row.shard][row.slot] = row.doc_id
        shards_by_hash[row.text_hash].add(row.shard)
    assert [sizes[shard] for shard in range(4)] == pytest.approx(
        [sizes.total() / 4] * 4, rel=0.02
    )
    assert sum(len(shards) > 1 for shards in shards_by_hash.values()) == 1
    assert sum(map(len, slots.values())) == 902

    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    for shard, ids in slots.items():
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert pq.ParquetFile(file).read()["doc_id"].to_pylist() == [
            ids[slot] for slot in range(len(ids))
        ]


def test_assigns_edge_case_rows_without_python_udfs(spark, capsys):
    assignments_df = assign_shards(
        documents(spark, EDGE_CASE_DOCUMENTS), [length("text")], shards=2
    )
    assert_rows(
        assignments_df.select("doc_id", "size"),
        *(
            (doc_id, len((text or "").encode()) + 1)
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ),
    )
    assignments_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_shards(spark):
    assert_rows(assign_shards(documents(spark, []), ["text"], shards=2))
