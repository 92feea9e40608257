"""Column expressions that several operators share."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    from_json,
    lit,
    posexplode_outer,
    row_number,
    try_divide,
)


def quoted(name: str) -> str:
    """A column name in the form that SQL text needs, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def literal_array(values: Sequence, element_type: str) -> Column:
    """A constant array, possibly nested, sent to the JVM in one call instead of one per value."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_name(names: Sequence[str], position: str) -> Column:
    """The entry of ``names`` that the column ``position`` points to, counted from 0."""
    return literal_array(names, "string")[col(position)]


def posexplode_nonempty(array: Column | str, position: str, value: str) -> Column:
    """One row per element of a non-empty array that is costly to compute.

    Ahead of a plain ``posexplode`` Catalyst filters out empty arrays, computing each twice.
    """
    return posexplode_outer(array).alias(position, value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """A ratio that counts as 0 where the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def margin_to_probability(margin: str) -> Column:
    """The probability of the positive class for a margin on the log-odds scale."""
    return 1.0 / (1.0 + exp(-col(margin)))


def margin_to_prediction(margin: str) -> Column:
    """The predicted class: 1 where the margin is above 0."""
    return (col(margin) > 0).cast("bigint")


def global_row_number(*order: Column | str) -> Column:
    """Number rows from 1. Only for reports whose length is fixed, such as one row per feature."""
    return row_number().over(Window.orderBy(*order))
