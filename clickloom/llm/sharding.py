"""Partition similar documents into equal-sized shards with a k-d tree, using only Spark SQL functions.

Each leaf is a shard. A node is split along its widest metadata dimension at the byte-weighted median. All
nodes of a level are split at once, and texts are never shuffled. Medians are exact: rows are range-partitioned
into blocks, the block totals locate the median's block, and only that block needs a row-level running sum.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    crc32,
    element_at,
    floor,
    length,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from clickloom.llm.tasks import lookup, store, temp_column_name, utf8
from clickloom.operators.skew import shuffle_partitions

TARGET_BYTES = 2**30
# A group of duplicate texts is split only if its total size exceeds this fraction of a shard.
MAX_UNSPLIT_GROUP_SHARE = 0.04

_TEXT_FINGERPRINT_COLUMNS = ["size", "text_crc32", "text_hash"]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Return each row's doc_id, `size`, `text_crc32`, `text_hash`, `shard` and `slot` within that shard.

    Shards and slots are zero-based, and slots are consecutive. A row's size is its text's byte length plus 1;
    null text is treated as empty. Nodes are split down to `target_bytes`, or into `shards` equal parts if
    given. When a node covers an odd number of shards, the split point shifts from the median proportionally.
    A shard deviates from its target size by at most about one document or one group of duplicate texts, so a
    very long text may leave another shard empty.

    Numeric dimensions are ordered by value and others by hash; nulls and non-finite numbers sort first.
    A node's width is normalized by the whole table's range. Any number of ties is broken by text and doc_id,
    so one source may span several shards. Duplicate texts use the coordinates of the copy with the smallest
    doc_id. Rows with a null or duplicate doc_id get slots like any other. Other columns are ignored.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError("sharding needs a dimension and a positive size")
    point = array(*(_coordinate(docs, dimension) for dimension in dimensions))
    points = store(
        docs.select("doc_id", *_text_fingerprint(), point.alias("point")), "points"
    )
    total_bytes, *global_ranges = points.agg(
        F.sum("size"), *_axis_ranges(len(dimensions))
    ).first()
    shards = shards or ceil((total_bytes or 1) / target_bytes)

    # A node is the range of shards it covers: `leaves` shards, starting at `shard`.
    nodes = _with_duplicate_groups(
        points, MAX_UNSPLIT_GROUP_SHARE * (total_bytes or 0) / shards
    )
    nodes = store(nodes.withColumns({"shard": lit(0), "leaves": lit(shards)}), "nodes")
    for _ in range((shards - 1).bit_length()):
        nodes = _split_nodes(nodes, global_ranges)
    return _with_slots(nodes.select("doc_id", *_TEXT_FINGERPRINT_COLUMNS, "shard"))


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write all columns of `docs` to a new directory, partitioned as `shard=N` according to `assign_shards`.

    Each partition has one Parquet file, sorted by slot. An existing `shard` column in `docs` is replaced.
    """
    assignment_col = temp_column_name()
    deduplicated = assignments.groupBy("doc_id", *_TEXT_FINGERPRINT_COLUMNS).agg(
        F.min("shard").alias("shard"), F.min("slot").alias("slot")
    )
    assignment = col(assignment_col)
    join_condition = struct("doc_id", *_text_fingerprint()) == struct(
        *(assignment[key].alias(key) for key in ["doc_id", *_TEXT_FINGERPRINT_COLUMNS])
    )
    sharded_docs = docs.join(
        deduplicated.select(struct("*").alias(assignment_col)), join_condition
    ).withColumn("shard", assignment["shard"])
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", assignment["slot"]
    )
    sorted_docs.drop(assignment_col).write.partitionBy("shard").parquet(path)


def _text_fingerprint() -> list[Column]:
    columns = length(utf8()).cast("long") + 1, crc32(utf8()), xxhash64(utf8())
    return [
        column.alias(name)
        for column, name in zip(columns, _TEXT_FINGERPRINT_COLUMNS, strict=True)
    ]


def _coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    value = col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        return when(value.isNotNull(), xxhash64(value).cast("double"))
    return when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))


def _axis_ranges(num_dimensions: int) -> list[Column]:
    return [
        F.max(col("point")[axis]) - F.min(col("point")[axis])
        for axis in range(num_dimensions)
    ]


def _with_duplicate_groups(points: DataFrame, max_unsplit_bytes: float) -> DataFrame:
    """Give duplicate texts the same point, adding a `member` tiebreaker only for groups too large to keep together."""
    groups = points.groupBy(*_TEXT_FINGERPRINT_COLUMNS).agg(
        F.min(struct("doc_id", "point")).alias("first"), count("*").alias("copies")
    )
    joined = lookup(groups.filter(col("copies") > 1), *_TEXT_FINGERPRINT_COLUMNS).join(
        points, "left"
    )
    member = when(col("copies") * col("size") > max_unsplit_bytes, col("doc_id"))
    return joined.select(
        "doc_id",
        *_TEXT_FINGERPRINT_COLUMNS,
        coalesce("first.point", "point").alias("point"),
        member.alias("member")
    )


def _split_nodes(nodes: DataFrame, global_ranges: Sequence[float | None]) -> DataFrame:
    """Assign each row to the left or right child of its node. Leaf nodes are unchanged."""
    relative_widths = (
        width / global_range if global_range else lit(0.0)
        for width, global_range in zip(_axis_ranges(len(global_ranges)), global_ranges)
    )
    widths = array(*(coalesce(width, lit(0.0)) for width in relative_widths))
    split_axes = nodes.groupBy("shard").agg(
        array_position(widths, array_max(widths)).cast("int").alias("axis")
    )
    sort_key = struct(
        element_at("point", col("axis")).alias("value"), "text_hash", "member"
    )
    keyed = (
        lookup(split_axes, "shard").join(nodes).withColumn("key", sort_key).drop("axis")
    )
    rows, blocks = _sorted_blocks(keyed, ["key"], F.sum("size"))

    left_leaves = floor(col("leaves") / 2).cast("int")
    weight_before = col("before")
    weight = col("weight")
    target_weight = col("goal")
    blocks = blocks.withColumn(
        "goal",
        F.sum("weight").over(Window.partitionBy("shard")) / col("leaves") * left_leaves,
    )
    median_blocks = lookup(
        blocks.filter(
            (weight_before <= target_weight) & (target_weight < weight_before + weight)
        ).drop("leaves"),
        "shard",
        "block",
    )
    keys = (
        median_blocks.join(rows)
        .groupBy("shard", "before", "goal", "key")
        .agg(F.sum("size").alias("weight"))
    )
    keys = keys.withColumn(
        "end",
        weight_before
        + F.sum("weight").over(Window.partitionBy("shard").orderBy("key")),
    )
    # The key that straddles the median goes to the side that holds more of its weight.
    median_keys = keys.filter(
        (col("end") - weight <= target_weight) & (target_weight < col("end"))
    )
    medians = median_keys.select(
        "shard",
        col("key").alias("median"),
        (col("end") - weight / 2 <= target_weight).alias("low"),
    )

    is_left = (col("key") < col("median")) | (
        (col("key") == col("median")) & col("low")
    )
    child_columns = {
        "shard": when(is_left, col("shard")).otherwise(col("shard") + left_leaves),
        "leaves": when(is_left, left_leaves).otherwise(col("leaves") - left_leaves),
    }
    return (
        lookup(medians, "shard")
        .join(rows)
        .withColumns(child_columns)
        .select(*nodes.columns)
    )


def _with_slots(leaves: DataFrame) -> DataFrame:
    sort_columns = ["doc_id", "text_hash"]
    rows, blocks = _sorted_blocks(
        leaves.withColumn("leaves", lit(1)), sort_columns, count("*")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy(*sort_columns)
    )
    with_offsets = lookup(
        blocks.select("shard", "block", "before"), "shard", "block"
    ).join(rows)
    return with_offsets.select(
        *leaves.columns, (col("before") + row_number - 1).alias("slot")
    )


def _sorted_blocks(
    nodes: DataFrame, sort_columns: Sequence[str], weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Range-partition the nodes. Return the rows with their `block`, and the blocks with the weight `before` them.

    Rows are materialized with their block ids, so they stay consistent with the totals if an executor is lost.
    """
    partitioned = nodes.repartitionByRange(
        shuffle_partitions(nodes), "shard", *sort_columns
    )
    rows = store(partitioned.withColumn("block", spark_partition_id()), "nodes")
    blocks = rows.groupBy("shard", "leaves", "block").agg(weight.alias("weight"))
    running_total = F.sum("weight").over(Window.partitionBy("shard").orderBy("block"))
    return rows, blocks.withColumn("before", running_total - col("weight"))
