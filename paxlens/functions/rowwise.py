"""Row-wise calculations as Spark SQL expression strings.

Strings work in both ``selectExpr`` and ``CREATE VIEW``, so each view is defined once. Arguments
are also SQL expressions. Lambda functions are avoided to preserve whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence


def flag(expr: str, literal: str) -> str:
    """Return 1 where ``expr`` equals ``literal`` and 0 otherwise, including for null."""
    escaped = literal.replace("\\", "\\\\").replace("'", "\\'")
    return f"bigint({expr} <=> '{escaped}')"


def replace_value(expr: str, old: int, new: int) -> str:
    """Replace ``old`` with ``new`` in ``expr``, preserving nulls."""
    return f"if({expr} = {old}, {new}, {expr})"


def round_to_bigint(expr: str) -> str:
    """Round to bigint, half away from zero, avoiding the decimal conversion in ``round``."""
    return f"(bigint({expr}) + bigint(2 * ({expr} - bigint({expr}))))"


def row_count(values: Sequence[str]) -> str:
    """Count the non-null ``values``."""
    return "(" + " + ".join(f"int({value} IS NOT NULL)" for value in values) + ")"


def row_sum(values: Sequence[str]) -> str:
    """Sum the non-null ``values`` as doubles so that outliers cannot cause integer overflow."""
    return "(" + " + ".join(f"coalesce(double({value}), 0D)" for value in values) + ")"


def row_mean(values: Sequence[str]) -> str:
    """Return the mean of the non-null ``values``, or null if all are null."""
    return f"try_divide({row_sum(values)}, {row_count(values)})"


def row_median(values: Sequence[str]) -> str:
    """Return the median of the non-null ``values``, or null if all are null."""
    sorted_nulls_last = f"sort_array(array({', '.join(values)}), false)"
    count = row_count(values)
    upper = f"double(get({sorted_nulls_last}, int(({count} - 1) div 2)))"
    lower = f"double(get({sorted_nulls_last}, int({count} div 2)))"
    return f"(({upper} + {lower}) * 0.5D)"
