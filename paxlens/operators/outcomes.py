"""Outcome counts and satisfaction rates by group, level and feature value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from paxlens.functions.frames import aggregate_by_feature_value, row_count_sql
from paxlens.operators.ordering import with_running_totals
from paxlens.schema import TARGET
from paxlens.session import checkpoint

# A bar segment is labelled only if it exceeds this percentage of its bar.
MIN_LABELLED_PERCENT = 5


def _counts(df: DataFrame) -> list[str]:
    return [
        f"{row_count_sql(df)} AS n",
        f"{row_count_sql(df, f'{TARGET} = 1')} AS n_satisfied",
    ]


def outcome_counts(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count all rows (``n``) and satisfied rows (``n_satisfied``) per group."""
    return df.groupBy(*group_cols).agg(*map(expr, _counts(df)))


def roll_up_counts(counts_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Roll up ``outcome_counts`` to coarser groups."""
    return counts_df.groupBy(*group_cols).agg(
        *(F.sum(c).alias(c) for c in ("n", "n_satisfied"))
    )


def counts_by_value(
    df: DataFrame, features: Sequence[str], cast: str | None = None
) -> DataFrame:
    """Compute ``outcome_counts`` for each ``feature`` and non-null ``value`` in a single scan."""
    return aggregate_by_feature_value(df, features, *_counts(df), cast=cast).filter(
        "value IS NOT NULL"
    )


def satisfied_share() -> Column:
    """Return the satisfaction rate for a row of ``outcome_counts``, or null for an empty group."""
    return try_divide("n_satisfied", "n")


def with_satisfied_share(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("satisfied_share", satisfied_share())


def standard_error() -> Column:
    """Return the standard error of the satisfaction rate, derived from the binary outcome counts."""
    share = satisfied_share()
    return sqrt(try_divide(share * (1 - share), col("n") - 1))


def shares_by_value(
    df: DataFrame, features: Sequence[str], cast: str | None = None
) -> DataFrame:
    """Compute the satisfaction rate for each feature value, along with the ``overall_share``."""
    counts_df = checkpoint(
        aggregate_by_feature_value(df, features, *_counts(df), cast=cast)
    )
    overall_share = counts_df.selectExpr("sum(n_satisfied) / sum(n)").scalar()
    return with_satisfied_share(counts_df.filter("value IS NOT NULL")).withColumn(
        "overall_share", overall_share
    )


def share_matrix(
    df: DataFrame, row_col: str, pivot_col: str, value_names: Mapping[int, str]
) -> DataFrame:
    """Pivot to ``n_<name>`` and ``mean_<name>`` for each ``pivot_col`` value in ``value_names``.

    Rows with any other value are dropped, and combinations that do not occur are null.
    """
    filtered_df = df.filter(
        col(row_col).isNotNull() & col(pivot_col).isin(*value_names)
    )
    pivoted_df = (
        filtered_df.groupBy(row_col)
        .pivot(pivot_col, list(value_names))
        .agg(count(TARGET).alias("n"), avg(TARGET).alias("mean"))
    )
    stat_cols = (
        col(f"{value}_{stat}").alias(f"{stat}_{name}")
        for stat in ("n", "mean")
        for value, name in value_names.items()
    )
    return pivoted_df.select(row_col, *stat_cols)


def shares_by_contrast(
    df: DataFrame, contrasts: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Compute the satisfaction rate by a string column, for rows inside and outside a group.

    Each contrast is (group column, value that defines the group, breakdown column). Rows with a
    null group value count as outside the group; rows with a null breakdown level are dropped.
    """
    columns = dict.fromkeys(
        name
        for group_col, _, breakdown_col in contrasts
        for name in (group_col, breakdown_col)
    )
    contrast_structs = (
        struct(
            lit(group_col).alias("group_column"),
            col(group_col).eqNullSafe(value).alias("in_group"),
            col(breakdown_col).alias("level"),
        )
        for group_col, value, breakdown_col in contrasts
    )
    exploded_df = outcome_counts(df, *columns).select(
        inline(array(*contrast_structs)), "n", "n_satisfied"
    )
    counts_df = roll_up_counts(
        exploded_df.filter("level IS NOT NULL"), "group_column", "in_group", "level"
    )
    return with_satisfied_share(counts_df)


def stacked_shares(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build stacked bar chart data per feature: non-null levels by descending share, with labels."""
    level_counts = (
        aggregate_by_feature_value(
            df, features, "count(*) AS n", "1 AS levels", cast="string"
        )
        .filter("value IS NOT NULL")
        .withColumnRenamed("value", "level")
    )
    stacked_df = with_running_totals(
        level_counts, ["feature"], [desc("n"), "level"], ["n", "levels"]
    )
    # Use integer arithmetic so that exact halves round up.
    permille_sql = "(2000 * n + n_total) div (2 * n_total)"
    label_sql = (
        f"concat(level, ' (', {permille_sql} div 10, '.', {permille_sql} % 10, '%)')"
    )
    return stacked_df.selectExpr(
        "feature",
        "level",
        "n",
        "n / n_total AS share",
        "int(levels_before + 1) AS place",
        "n_before / n_total AS stack_base",
        f"if(100 * n > {MIN_LABELLED_PERCENT} * n_total, {label_sql}, NULL) AS label",
    )
