"""Running aggregates over time-ordered groups that may be too large for a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from clickloom.config import SLICE_SECONDS
from clickloom.functions.dates import SECOND, slice_start
from clickloom.functions.picks import with_timestamp
from clickloom.operators.skew import shuffle_partitions
from clickloom.schemas import TIMESTAMP

_SLICE = "_slice"


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
    *,
    heavy: bool,
    include_current: bool = True,
) -> DataFrame:
    """Replace each column in `aggregates` with its running aggregate within the group.

    The aggregates must be mergeable: F.max, F.min or F.sum. `order_by` must start with a non-null timestamp
    in microseconds. With `include_current`, the window frame includes the current row and its ties;
    without it, the ordering must have no ties.

    Skewed groups (`heavy=True`) are split into time slices that run in parallel. Each slice is aggregated
    to one row, and a window over those rows computes the carry-over from all earlier slices. The carry-over
    is prepended to the slice as an extra row with a null timestamp.
    """
    time_col = order_by[0]
    if heavy:
        df = df.withColumn(
            _SLICE,
            slice_start(F.col(time_col), SLICE_SECONDS.of(df.sparkSession) * SECOND),
        )
        prior_window = (
            Window.partitionBy(*group_cols)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slices = df.groupBy(*group_cols, _SLICE).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
        )
        carry_over = slices.withColumns(
            {
                name: agg_fn(name).over(prior_window)
                for name, agg_fn in aggregates.items()
            }
        )
        group_cols = [*group_cols, _SLICE]
        # Repartition explicitly: one key's rows compress so well that Spark would coalesce the slices into few tasks.
        df = df.unionByName(carry_over, allowMissingColumns=True).repartition(
            shuffle_partitions(df), *group_cols
        )

    running_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    if not include_current:
        running_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumns(
        {name: agg_fn(name).over(running_window) for name, agg_fn in aggregates.items()}
    )
    return df.filter(F.col(time_col).isNotNull()).drop(_SLICE) if heavy else df


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    time_col: str = TIMESTAMP,
    *,
    heavy: bool,
) -> DataFrame:
    """Fill nulls in each column independently with the group's latest value at or before the row's timestamp.

    Timestamp ties resolve to the maximum value, so the result does not depend on row order.
    """
    temp_cols = {f"_seen_{col}": col for col in columns}
    df = df.withColumns(
        {name: with_timestamp(col, time_col) for name, col in temp_cols.items()}
    )
    df = with_running_aggregates(
        df, group_cols, [time_col], dict.fromkeys(temp_cols, F.max), heavy=heavy
    )
    return df.withColumns(
        {col: coalesce(col, f"{name}.value") for name, col in temp_cols.items()}
    ).drop(*temp_cols)


def with_previous(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], *, heavy: bool
) -> DataFrame:
    """Add `previous`, a struct of the `order_by` columns of the group's preceding row. Ties are not allowed."""
    df = df.withColumn("previous", struct(*order_by))
    return with_running_aggregates(
        df,
        group_cols,
        order_by,
        {"previous": F.max},
        heavy=heavy,
        include_current=False,
    )
