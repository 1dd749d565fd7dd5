"""Data skew handling that prevents a hot key from causing a straggler task.

A crawler, or all events without a visitor id, can account for a third of the rows. Plain aggregations
tolerate this because Spark pre-aggregates before the shuffle. Windows and joins do not, so skewed
(heavy) keys are detected first and processed on a separate path. Neither path drops rows.
"""

from collections.abc import Mapping, Sequence
from copy import copy
from functools import reduce
from math import ceil
from operator import and_
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from clickloom.config import (
    BROADCAST_BYTES,
    SKEWED_KEY_BYTES,
    SKEWED_KEY_ROWS,
    TASK_ROWS,
)
from clickloom.schemas import TIMESTAMP, VISITOR
from clickloom.session import COMPACT_WRITE_SETTINGS, UNSORTED_WRITE_SETTINGS, tuned
from clickloom.sources.scratch import materialize, materialize_with_size

SALT_BUCKETS = "_parts"

# Above this partition count, Spark buffers a task's shuffle output in memory instead of writing it directly.
_UNBUFFERED_SHUFFLE_TASKS = 200
_ROWS = "_rows"
_SALT = "_salt"
_HEAVY = "is_heavy_visitor"


class VisitorTransform(Protocol):
    """A transformation that processes each visitor independently. `heavy` is true on the skewed path."""

    def __call__(self, df: DataFrame, /, *, heavy: bool) -> DataFrame: ...


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Shuffle `count` rows by these keys, into tasks of about `spark.clickloom.taskRows` rows at most.

    Spark would size the tasks by compressed bytes, of which events take a tenth of what they need in memory.
    There are more than 200 tasks only if `spark.sql.shuffle.partitions` allows it.
    """
    num_tasks = ceil(row_count / TASK_ROWS.of(df.sparkSession))
    if num_tasks <= 1:
        return df.repartition(*keys)
    max_tasks = max(_UNBUFFERED_SHUFFLE_TASKS, shuffle_partitions(df))
    return df.repartition(
        min(max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), max_tasks),
        *keys,
    )


class HeavyKeys:
    """A materialized table of the keys with more than `spark.clickloom.heavyKeyRows` rows. Falsy if there are none.

    `heavy_rows` counts the rows with a skewed key, and `ordinary_rows` counts the rest.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]) -> None:
        threshold = SKEWED_KEY_ROWS.of(df.sparkSession)
        counts = df.groupBy(*on).agg(count("*").alias(_ROWS))
        num_buckets = least(
            F.ceil(col(_ROWS) / max(threshold, 1)), lit(shuffle_partitions(df))
        ).cast("int")
        # Aggregate all non-skewed keys into a single row with null grouping columns.
        skewed_cols = (
            when(col(_ROWS) > threshold, col(name)).alias(name)
            for name in (*on, SALT_BUCKETS)
        )
        counts = (
            counts.withColumn(SALT_BUCKETS, num_buckets)
            .groupBy(*skewed_cols)
            .agg(F.sum(_ROWS).alias(_ROWS))
        )
        counts, self._size = materialize_with_size(counts, "heavy-keys")
        self.rows = counts.filter(isnotnull(SALT_BUCKETS)).drop(_ROWS)
        self.on = list(on)
        totals = dict(counts.groupBy(isnotnull(SALT_BUCKETS)).sum(_ROWS).collect())
        self.heavy_rows = totals.get(True, 0)
        self.ordinary_rows = totals.get(False, 0)

    def __bool__(self) -> bool:
        return self.heavy_rows > 0

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the SALT_BUCKETS column, which scales with the key's row count and is null for non-skewed keys."""
        if self._size <= SKEWED_KEY_BYTES.of(df.sparkSession):
            return null_safe_join(df, broadcast(self.rows), self.on, "left")
        return _salt_and_join(
            df, self.rows, self.on, lit(shuffle_partitions(df)), "left"
        )


def transform_per_visitor(
    df: DataFrame,
    transform: VisitorTransform,
    counted: DataFrame | None = None,
    *,
    merges: bool = False,
    weight: int = 1,
) -> DataFrame:
    """Apply `transform` to all visitors, processing skewed visitors separately.

    Non-skewed rows are shuffled once, by visitor, and every aggregation and window in `transform`
    reuses that partitioning. Skewed visitors are passed unshuffled with `heavy=True`, which tells the
    operators to spread each of them across many tasks. If `df` is expensive to compute, pass its
    source table as `counted`: skew is then detected on that table, and `df` is computed only once.

    Set `merges` if `transform` starts by merging whole rows that share a timestamp. A task would then hold
    its entire input in memory, so large skewed inputs are first repartitioned to bound the task size.
    Row counts are multiplied by `weight` when sizing partitions.
    """
    heavy = HeavyKeys(df if counted is None else counted, [VISITOR])
    regular_count = weight * heavy.ordinary_rows
    skewed_count = weight * heavy.heavy_rows
    if not heavy:
        return transform(
            _repartition_by_row_count(df, regular_count, VISITOR), heavy=False
        )
    df = (
        heavy.mark(df)
        .withColumn(_HEAVY, col(SALT_BUCKETS).isNotNull())
        .drop(SALT_BUCKETS)
    )
    if counted is not None:
        with tuned(df.sparkSession, UNSORTED_WRITE_SETTINGS | COMPACT_WRITE_SETTINGS):
            df = materialize(df, "routes", partition_by=_HEAVY)
    regular_df = _repartition_by_row_count(
        df.filter(~col(_HEAVY)).drop(_HEAVY), regular_count, VISITOR
    )
    skewed_df = df.filter(_HEAVY).drop(_HEAVY)
    if merges and skewed_count > TASK_ROWS.of(df.sparkSession):
        # Include the input partition id so that duplicates of a row do not all land in one task before merging.
        skewed_df = _repartition_by_row_count(
            skewed_df, skewed_count, TIMESTAMP, spark_partition_id()
        )
    return transform(regular_df, heavy=False).unionByName(
        transform(skewed_df, heavy=True)
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate wide rows with a visitor and a timestamp. A plain `distinct` would buffer a task's entire input."""
    return transform_per_visitor(
        df, lambda subset_df, heavy: subset_df.distinct(), merges=True, weight=4
    )


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    heavy: bool,
) -> DataFrame:
    """Add group-level aggregates to every row. Null keys are grouped like any other value."""
    if not heavy:
        window = Window.partitionBy(*group_cols)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    aggregated_df = df.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return Lookup(aggregated_df, group_cols).join(df.drop(*aggregates), "left")


class Lookup:
    """A lookup table with few rows per key that can be joined to a large DataFrame regardless of skew.

    It is materialized and measured once. If it fits within `spark.clickloom.broadcastBytes` it is broadcast;
    otherwise a shuffle join is used, with skewed keys salted. Joins are null-safe by default. Setting
    `nulls_match=False` drops lookup rows with null keys and lets Spark broadcast integer keys far more compactly.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], nulls_match: bool = True
    ) -> None:
        self.rows, size_bytes = materialize_with_size(
            df if nulls_match else df.dropna(subset=keys), "lookup"
        )
        self.keys = list(keys)
        self.nulls_match = nulls_match
        self.is_small = size_bytes <= BROADCAST_BYTES.of(df.sparkSession)

    def by(self, *keys: str) -> "Lookup":
        """Return a lookup over the same materialized data with different join keys."""
        rekeyed = copy(self)
        rekeyed.keys = list(keys)
        return rekeyed

    def join(
        self, df: DataFrame, how: str = "inner", on: Sequence[str] | None = None
    ) -> DataFrame:
        """Join the lookup's non-key columns onto `df`. Pass `on` if the join keys have different names in `df`."""
        on = list(on or self.keys)
        lookup = self.rows.withColumnsRenamed(dict(zip(self.keys, on, strict=True)))
        if not self.is_small:
            return salted_join(df, lookup, HeavyKeys(df, on), how)
        return _equi_join(df, broadcast(lookup), on, how, self.nulls_match)


def salted_join(
    df: DataFrame, lookup: DataFrame, heavy: HeavyKeys, how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup`, salting the skewed keys and replicating their lookup rows for each salt bucket."""
    if not heavy:
        return null_safe_join(df, lookup, heavy.on, how)
    return _salt_and_join(
        heavy.mark(df),
        heavy.mark(lookup),
        heavy.on,
        coalesce(SALT_BUCKETS, lit(1)),
        how,
        SALT_BUCKETS,
    )


def _salt_and_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    num_buckets: Column,
    how: str,
    *drop_cols: str,
) -> DataFrame:
    # Salt with the input partition id: unlike a random number it is stable across task retries,
    # and unlike a hash it also spreads out identical rows.
    salted_df = df.withColumn(_SALT, spark_partition_id() % num_buckets).drop(
        *drop_cols
    )
    replicated_df = lookup.withColumn(
        _SALT, explode(sequence(lit(0), num_buckets - 1))
    ).drop(*drop_cols)
    return null_safe_join(salted_df, replicated_df, [*on, _SALT], how).drop(_SALT)


def null_safe_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns of `df`."""
    return _equi_join(df, lookup, on, how, nulls_match=True)


def _equi_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in on}
    key_pairs = [(col(key), col(alias)) for key, alias in key_aliases.items()]
    condition = reduce(
        and_,
        (
            left.eqNullSafe(right) if nulls_match else left == right
            for left, right in key_pairs
        ),
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
