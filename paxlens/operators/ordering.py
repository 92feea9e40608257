"""Ranks, running totals and exact quantiles without sorting any group in a single task.

A window over a whole group would put that group, perhaps a third of all rows, into one task.
Instead, one shuffle splits the rows into evenly sized range partitions. Each task computes running
totals within its partition, and an offset table with one row per group and partition converts them
into running totals over the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from paxlens.session import checkpoint

SLICE_COLUMN = "_slice"
# Number of key bits resolved by each pass of ``find_keys_at_ranks``.
BITS_PER_PASS = 12


def range_partition_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n_partitions: int | None = None,
) -> DataFrame:
    """Range-partition and sort by ``keys`` and ``order_by``, and add each row's partition id.

    Partition boundaries are sampled and differ between evaluations, so a caller that reads the
    result twice must checkpoint it.
    """
    partition_args = [n_partitions] if n_partitions else []
    sorted_df = df.repartitionByRange(
        *partition_args, *keys, *order_by
    ).sortWithinPartitions(*keys, *order_by)
    return sorted_df.withColumn(SLICE_COLUMN, spark_partition_id())


def with_partition_running_totals(
    df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``<count>_tally``, the sum of an integer column over the partition's preceding rows.

    Rows are streamed in place, whereas a window would shuffle and buffer each partition.
    """

    def add_running_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(count_cols, 0)
        for batch in batches:
            for name in count_cols:
                values = np.asarray(batch[name], np.int64)
                prefix_sums = totals[name] + values.cumsum() - values
                batch = batch.append_column(f"{name}_tally", pa.array(prefix_sums))
                totals[name] += values.sum()
            yield batch

    total_fields = [StructField(f"{name}_tally", LongType()) for name in count_cols]
    return df.mapInArrow(
        add_running_totals, StructType(df.schema.fields + total_fields)
    )


def _add_partition_offsets(
    df: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add group-level ``<count>_before`` and ``<count>_total`` from each ``<count>_tally``."""
    # A struct join key is null-safe, and including the partition id spreads out skewed groups.
    keyed_df = checkpoint(df).withColumn("_part", struct(SLICE_COLUMN, *keys))
    partition_stats = keyed_df.groupBy("_part").agg(
        *(
            expr(f"struct(sum({c}) AS size, min({c}_tally) AS start) AS {c}")
            for c in count_cols
        )
    )
    group_window = Window.partitionBy(*(col("_part")[key] for key in keys))
    running_window = group_window.orderBy(col("_part")[SLICE_COLUMN])
    offsets = []
    for name in count_cols:
        size = col(f"{name}.size")
        start = col(f"{name}.start")
        offsets.append(
            (F.sum(size).over(running_window) - size - start).alias(f"{name}_shift")
        )
        offsets.append(F.sum(size).over(group_window).alias(f"{name}_total"))
    # Broadcast the small offset table explicitly: Spark only estimates the checkpoint's size and
    # may otherwise broadcast the large side.
    joined_df = keyed_df.join(
        broadcast(partition_stats.select("_part", *offsets)), "_part"
    )
    return joined_df.withColumns(
        {f"{c}_before": expr(f"{c}_tally + {c}_shift") for c in count_cols}
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<count>_before`` and ``<count>_total`` for each integer column in ``count_cols``.

    These are sums over the group's preceding rows and over all its rows. Counts must be
    non-negative, and ``order_by`` must be unique within a group so task retries are deterministic.
    """
    totals_df = _add_partition_offsets(
        with_partition_running_totals(
            range_partition_and_sort(df, keys, order_by), count_cols
        ),
        keys,
        count_cols,
    )
    return totals_df.select(
        *df.columns, *(f"{c}_{s}" for c in count_cols for s in ("before", "total"))
    )


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    ``order_by`` must be unique within a group so task retries are deterministic.
    """
    counter_cols = {"_row": lit(1), "_row_tally": monotonically_increasing_id()}
    totals_df = _add_partition_offsets(
        range_partition_and_sort(df, keys, order_by).withColumns(counter_cols),
        keys,
        ["_row"],
    )
    position_cols = expr("_row_before AS position"), expr("_row_total AS group_size")
    return totals_df.select(*df.columns, *position_cols)


def find_keys_at_ranks(
    df: DataFrame,
    condition: Column,
    key: str,
    get_ranks: Callable[[int], Sequence[int]],
) -> list[tuple[bool, int]]:
    """Find the integer keys at a few exact ranks on each side of a condition, without sorting.

    ``get_ranks`` maps a side's row count to the zero-based target ranks. This is a radix select:
    each pass counts keys by their next bits within the ranges that still contain a target rank, so
    only counts are shuffled and later passes can skip row groups.
    """
    keys_df = df.select(condition.alias("side"), col(key).cast("bigint").alias("key"))
    side_stats = (
        keys_df.groupBy("side").agg(count("*"), F.min("key"), F.max("key")).collect()
    )
    # Each search is (side, rank within the key range, lower bound, upper bound).
    searches = [
        (side, rank, low, high)
        for side, n, low, high in side_stats
        for rank in get_ranks(n)
    ]
    while max_width := max((high - low for _, _, low, high in searches), default=0):
        shift = max(0, max_width.bit_length() - BITS_PER_PASS)
        predicates = {
            f"side = {side} AND key BETWEEN {low} AND {high}"
            for side, _, low, high in searches
        }
        buckets = (
            keys_df.where(" OR ".join(sorted(predicates)))
            .groupBy("side", shiftright("key", shift))
            .agg(
                count("*").alias("n"),
                F.min("key").alias("low"),
                F.max("key").alias("high"),
            )
            .toArrow()
            .sort_by("low")
            .to_pandas()
        )
        for i, (side, rank, low, _) in enumerate(searches):
            candidates = buckets[(buckets.side == side) & (buckets.low >= low)]
            bucket = candidates.n.cumsum().searchsorted(rank, side="right")
            narrowed = (
                rank - candidates.n.iloc[:bucket].sum(),
                candidates.low.iloc[bucket],
                candidates.high.iloc[bucket],
            )
            searches[i] = (side, *map(int, narrowed))
    return [(side, low) for side, _, low, _ in searches]


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with cumulative counts.

    ``n``, ``n_before`` and ``n_total`` count the rows at the value, below it and in the group;
    ``values_before`` and ``values_total`` count distinct values in the same way. If given,
    ``weight`` names a column of frequency weights for the input rows.
    """
    value_counts = (
        df.where(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(
            (F.sum(weight) if weight else count("*")).alias("n"), lit(1).alias("values")
        )
    )
    return with_running_totals(value_counts, keys, ["value"], ["n", "values"]).drop(
        "values"
    )


def percentile(percent: int) -> Column:
    """Aggregate ``rank_distinct_values`` to an exact percentile, interpolated at ``p * (N - 1)``."""
    scaled_rank = f"({percent} * (n_total - 1))"
    lower = f"max(if(n_before <= {scaled_rank} div 100, double(value), NULL))"
    upper = f"max(if(n_before <= ({scaled_rank} + 99) div 100, double(value), NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({scaled_rank} % 100) / 100")
