"""Helpers for reshaping and validating DataFrames."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    row_number,
)

from paxlens.functions.columns import lookup_name, quoted
from paxlens.session import checkpoint, create_local_frame

# Optional frequency weight: the number of source rows that each row represents.
WEIGHT_COLUMN = "_n"
ROWS_PER_PORTION = 250_000


def row_count_sql(frame: DataFrame, condition: str = "true") -> str:
    """Build a SQL aggregate that counts rows matching ``condition``, using weights if present."""
    if WEIGHT_COLUMN not in frame.columns:
        return f"count_if({condition})"
    return f"coalesce(sum({WEIGHT_COLUMN}) FILTER (WHERE {condition}), 0)"


def require_columns(frame: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any of ``names`` that are missing from ``frame``."""
    present = set(frame.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name."""
    return reduce(DataFrame.unionByName, frames)


def union_with_label(frames: Mapping[object, DataFrame], label: str) -> DataFrame:
    """Union ``frames``, prepending a column named ``label`` that holds each frame's key."""
    return union_all(
        frame.select(lit(key).alias(label), "*") for key, frame in frames.items()
    )


def partial_sums(
    frame: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate sums by ``keys`` in bounded chunks of each partition, without a shuffle.

    This reduces hot keys like Spark's map-side aggregation, but avoids holding all of a task's
    distinct keys in memory, which takes gigabytes for a large, high-cardinality input split.
    """
    dtypes = dict(
        frame.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sum_cols)).dtypes
    )

    def aggregate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(chunk).group_by(list(keys), use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in sum_cols])
        projected = sums.select([*keys, *(f"{name}_sum" for name in sum_cols)])
        return projected.rename_columns(list(dtypes)).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            n_rows += len(batch)
            if n_rows >= ROWS_PER_PORTION:
                yield from aggregate_chunk(chunk)
                chunk, n_rows = [], 0
        if chunk:
            yield from aggregate_chunk(chunk)

    typed_df = frame.select(*(col(name).cast(dtype) for name, dtype in dtypes.items()))
    schema = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in dtypes.items())
    return typed_df.mapInArrow(aggregate_partition, schema)


def aggregate_by_feature_value(
    frame: DataFrame, features: Sequence[str], *aggregates: str, cast: str | None = None
) -> DataFrame:
    """Compute the SQL ``aggregates`` per ``feature`` and ``value``, including null values.

    Profiles any number of columns with one scan and one small shuffle. Use ``cast`` to convert
    mixed-type columns to a common type. Grouping by column index is twice as fast as by name.
    """
    values = (
        f"CAST({quoted(name)} AS {cast})" if cast else quoted(name) for name in features
    )
    return (
        frame.selectExpr(
            "*", f"posexplode(array({', '.join(values)})) AS (_number, _value)"
        )
        .groupBy("_number", col("_value").alias("value"))
        .agg(*map(expr, aggregates))
        .select(lookup_name(features, "_number").alias("feature"), "*")
        .drop("_number")
    )


class MarginalCounts:
    """Row counts for several grouping sets, each also grouped by ``key``, computed in one scan."""

    def __init__(
        self, frame: DataFrame, grouping_sets: Sequence[tuple[str, ...]], key: str
    ):
        dtypes = dict(frame.dtypes)

        def assign_fields(cols: tuple[str, ...]) -> dict[str, str]:
            """Assign columns to per-type fields, shared across sets to keep the key narrow."""
            types = [dtypes[name] for name in cols]
            return {
                f"{types[i]}_{types[:i].count(types[i])}": c for i, c in enumerate(cols)
            }

        self._key = key
        self._fields = {cols: assign_fields(cols) for cols in grouping_sets}
        names = sorted({name for fields in self._fields.values() for name in fields})
        stack_rows = (
            ", ".join(
                [
                    str(set_id),
                    *(quoted(fields[n]) if n in fields else "NULL" for n in names),
                ]
            )
            for set_id, fields in enumerate(self._fields.values())
        )
        stack_expr = expr(f"stack({len(self._fields)}, {', '.join(stack_rows)})")
        unpivoted_df = frame.select(key, stack_expr.alias("_number", *names))
        grouped = unpivoted_df.groupBy(*unpivoted_df.columns)
        self._counts = checkpoint(grouped.agg(count("*").alias(WEIGHT_COLUMN)))

    def of(self, grouping_sets: Sequence[tuple[str, ...]]) -> DataFrame:
        """Return weighted rows for disjoint grouping sets; columns outside a row's set are null."""
        set_ids = {cols: list(self._fields).index(cols) for cols in grouping_sets}
        select_exprs = (
            f"if(_number = {set_id}, {quoted(field)}, NULL) AS {quoted(name)}"
            for cols, set_id in set_ids.items()
            for field, name in self._fields[cols].items()
        )
        filtered_df = self._counts.filter(col("_number").isin(*set_ids.values()))
        return filtered_df.selectExpr(*select_exprs, self._key, WEIGHT_COLUMN)


def get_latest_per_key(
    frame: DataFrame, key: str, revision: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``revision`` per non-null key; null revisions rank lowest.

    Spark applies the one-row window group limit both before and after the shuffle, so even a hot
    key with a third of the rows shuffles only one row per task.
    """
    latest_first = Window.partitionBy(key).orderBy(*map(desc_nulls_last, revision))
    keyed_df = frame.filter(col(key).isNotNull())
    ranked_df = keyed_df.withColumn("_rank", row_number().over(latest_first))
    return ranked_df.filter("_rank = 1").drop("_rank")


def fill_missing_combinations(
    counts: DataFrame, dimensions: Mapping[str, Sequence]
) -> DataFrame:
    """Add a zero-filled row for each combination of dimension values missing from ``counts``."""
    dtypes = dict(counts.dtypes)
    schema = ", ".join(f"{quoted(name)} {dtypes[name]}" for name in dimensions)
    grid_df = create_local_frame(
        counts.sparkSession, itertools.product(*dimensions.values()), schema
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in counts.columns if name not in dimensions
    )
    padded_df = counts.unionByName(grid_df, allowMissingColumns=True)
    return padded_df.groupBy(*dimensions).agg(*sum_exprs).fillna(0)


def fill_missing_keys(
    report: DataFrame, key: str, values: Sequence, zero: Sequence[str] = ()
) -> DataFrame:
    """Reindex ``report`` to the keys in ``values``, filling nulls with 0 in ``zero`` columns only."""
    schema = f"{quoted(key)} {dict(report.dtypes)[key]}"
    keys_df = create_local_frame(
        report.sparkSession, ((value,) for value in values), schema
    )
    joined_df = keys_df.join(report, key, "left")
    return joined_df.withColumns({name: coalesce(name, lit(0)) for name in zero})
