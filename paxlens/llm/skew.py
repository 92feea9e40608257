"""Salted joins between rows and their group aggregates, for heavily skewed keys.

Each row gets a salt in the ``lane`` column. The aggregation records which salts occur in each
group, and its result is replicated only to those. A hot key is spread over all salt buckets, which
adaptive query execution may split further, while a rare key costs at most one copy per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, explode, expr, lit, pmod, sequence, xxhash64

N_SALT_BUCKETS = 64
MAX_BROADCAST_BYTES = 32 * 2**20


def with_salt(df: DataFrame, *spread_by: str) -> DataFrame:
    """Add the salt ``lane``, hashed from columns that vary within a group to be stable on retry."""
    return df.withColumn(
        "lane", pmod(xxhash64(*spread_by), lit(N_SALT_BUCKETS)).cast("int")
    )


def salt_bitmask() -> Column:
    """Aggregate a group's salt values into the bitmask ``lanes``."""
    return expr("bit_or(shiftleft(1L, lane)) AS lanes")


def salted_join(salted: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner-join ``with_salt`` output to ``groups``, one row per key with its ``salt_bitmask``."""
    replicated = groups.withColumn(
        "lane", explode(sequence(lit(0), lit(N_SALT_BUCKETS - 1)))
    )
    salted_groups = replicated.filter(bit_get("lanes", "lane") == 1).drop("lanes")
    return salted.join(salted_groups, [key, "lane"]).drop("lane")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add aggregates over each row's non-null ``key``, keeping groups that satisfy ``having``."""
    salted = with_salt(df, spread_by)
    groups = salted.groupBy(key).agg(*aggregates, salt_bitmask())
    return salted_join(salted, groups if having is None else groups.filter(having), key)
