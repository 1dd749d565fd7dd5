"""Row numbering and pair generation that avoid shuffling a whole table or group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from clickloom.operators.skew import Lookup, shuffle_partitions
from clickloom.sources.scratch import materialize

TILE_ROWS = 256


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "rank"
) -> DataFrame:
    """Add a global row number starting at 1. `order_by` must not produce ties.

    Rows are range-partitioned and numbered within each partition. Only the partition counts go to a single task.
    """
    ranges = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    running_window = Window.partitionBy(col("_range").isNull()).orderBy("_range")
    range_counts = ranges.groupBy("_range").count()
    offsets = range_counts.select(
        "_range", (F.sum("count").over(running_window) - col("count")).alias("_offset")
    )
    local_rank = row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return (
        ranges.join(offsets, "_range")
        .withColumn(output_col, col("_offset") + local_rank)
        .drop("_range", "_offset")
    )


def tiled_pairs(df: DataFrame, group_cols: Sequence[str], item_col: str) -> DataFrame:
    """Generate all pairs of rows within each group, for reports whose output is itself a set of pairs.

    `item_col` must be unique within a group. The result has `group_cols` and the structs `a` and `b`, with the
    smaller item in `a`. Each group is split into tiles of about TILE_ROWS rows and each pair of tiles is a
    separate join key, which spreads a large group across many tasks. Callers should filter the input first.
    """
    tile_counts = df.groupBy(*group_cols).agg(
        ceil(count("*") / TILE_ROWS).cast("int").alias("_tiles")
    )
    tiled_df = Lookup(tile_counts.filter(col("_tiles") > 1), group_cols).join(
        df, "left"
    )
    num_tiles = coalesce("_tiles", lit(1))
    tile_id = pmod(F.hash(item_col), num_tiles)
    payload = struct(*(name for name in df.columns if name not in group_cols))
    high_tiles = explode(sequence(tile_id, num_tiles - 1))
    low_tiles = explode(sequence(lit(0), tile_id))
    left = tiled_df.select(
        *group_cols,
        payload.alias("x"),
        tile_id.alias("_low"),
        high_tiles.alias("_high")
    )
    right = tiled_df.select(
        *group_cols, payload.alias("y"), tile_id.alias("_high"), low_tiles.alias("_low")
    )

    # The join output is much larger than its input, so Spark must not coalesce its partitions by input size.
    keys = [*group_cols, "_low", "_high"]
    num_partitions = shuffle_partitions(df)
    joined = left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("shuffle_hash"), keys
    )
    x, y = col("x"), col("y")
    x_first = x[item_col] < y[item_col]
    pairs = joined.filter((col("_low") < col("_high")) | x_first)
    return pairs.select(
        *group_cols,
        when(x_first, x).otherwise(y).alias("a"),
        when(x_first, y).otherwise(x).alias("b")
    )
