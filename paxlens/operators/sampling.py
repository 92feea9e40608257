"""Samples, permutations and folds that depend on row keys and a seed, never on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from paxlens.operators.ordering import find_keys_at_ranks, with_positions
from paxlens.schema import ID, TARGET

N_FOLDS = 5


def _random_sort_key(key: str, seed: int) -> Column:
    """Return a seeded hash of ``key``, which is deterministic across task retries."""
    return xxhash64(lit(seed).cast("bigint"), key)


def _with_random_positions(df: DataFrame, seed: int, key: str) -> DataFrame:
    hashed_df = df.withColumn("_lottery", _random_sort_key(key, seed))
    return with_positions(hashed_df, [], ["_lottery", key]).drop("_lottery")


def _join_by_position(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    # Avoid a broadcast join: both sides are full size and checkpoint size estimates are unreliable.
    return left_df.hint("merge").join(right_df, "position")


def sample_exactly(df: DataFrame, size: int, seed: int, key: str = ID) -> DataFrame:
    """Return a simple random sample of ``size`` rows, or all rows if there are fewer.

    Selects the rows with the lowest key hashes. A first pass counts the hashes in log2 buckets,
    so only about twice ``size`` rows need to be sorted.
    """
    hashed_df = df.withColumn(
        "_lottery", shiftrightunsigned(_random_sort_key(key, seed), 1)
    )
    bucket = floor(log2(col("_lottery") + 1.0))
    n_candidates = 0
    for max_bucket, n in sorted(hashed_df.groupBy(bucket).count().collect()):
        n_candidates += n
        if n_candidates >= size:
            hashed_df = hashed_df.filter(bucket <= max_bucket)
            break
    return hashed_df.orderBy("_lottery", key).limit(size).drop("_lottery")


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], seed: int, key: str = ID
) -> DataFrame:
    """Add a ``donor`` struct holding ``columns`` under a uniformly random row permutation.

    The i-th row in ``key`` order is joined to the i-th row in hash order, so the join has no skew.
    """
    donor_df = _with_random_positions(
        df.select(key, struct(*columns).alias("donor")), seed, key
    )
    joined_df = _join_by_position(
        with_positions(df, [], [key]), donor_df.select("position", "donor")
    )
    return joined_df.select(*df.columns, "donor")


def with_repeated_permutations(
    df: DataFrame, columns: Sequence[str], seed: int, n_repeats: int, key: str = ID
) -> DataFrame:
    """Return each row once per ``repeat``, with that repeat's permuted ``columns`` in ``donor``.

    Rows are randomly ordered with a single sort, and each repeat applies a circular shift by a
    random offset. Every donor is equally likely for every row.
    """
    indexed_df = _with_random_positions(df, seed, key)
    offset = pmod(_random_sort_key("repeat", seed), "group_size")
    donor_df = indexed_df.withColumn(
        "repeat", explode(lit(list(range(n_repeats))))
    ).select(
        ((col("position") + offset) % col("group_size")).alias("position"),
        "repeat",
        struct(*columns).alias("donor"),
    )
    return _join_by_position(indexed_df, donor_df).select(
        *df.columns, "repeat", "donor"
    )


def shuffle_column(df: DataFrame, column: str, seed: int, key: str = ID) -> DataFrame:
    """Permute one column across all rows, leaving the other columns unchanged."""
    permuted_df = with_permuted_columns(df, [column], seed, key)
    return permuted_df.withColumn(column, col("donor")[column]).drop("donor")


def with_folds(
    df: DataFrame, n_folds: int = N_FOLDS, label: str = TARGET, key: str = ID
) -> DataFrame:
    """Add ``fold``, stratified by the 0/1 label: contiguous ``key`` ranges, larger folds first.

    Once the boundary keys are known, the fold is a column expression and needs no shuffle.
    """

    def get_fold_starts(n_rows: int) -> list[int]:
        base_size, remainder = divmod(n_rows, n_folds)
        return [
            fold * base_size + min(fold, remainder)
            for fold in range(1, min(n_folds, n_rows))
        ]

    is_positive = col(label) == 1
    boundaries = find_keys_at_ranks(df, is_positive, key, get_fold_starts)

    def build_fold_expr(stratum: bool) -> Column:
        terms = (
            f"int({key} >= {start_key})"
            for group, start_key in boundaries
            if group == stratum
        )
        return expr(" + ".join(terms) or "0")

    fold = when(is_positive, build_fold_expr(True)).otherwise(build_fold_expr(False))
    return df.withColumn("fold", fold)
