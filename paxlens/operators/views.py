"""The chain of views from raw survey responses to model features.

Each view maps its column names to SQL expressions over the previous view. Catalyst collapses the
chain into one projection on the scan, so a report reads only the raw columns that it needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, expr, isnull, when

from paxlens.functions.columns import quoted
from paxlens.functions.frames import require_columns
from paxlens.functions.rowwise import flag, round_to_bigint, replace_value, row_mean
from paxlens.schema import (
    CABIN_RATINGS,
    ID,
    NEUTRAL_RATING,
    RATING_SOURCES,
    RAW_ARRIVAL_DELAY,
    RAW_DEPARTURE_DELAY,
    RAW_TYPES,
    SERVICE_RATINGS,
    SKIPPED_RATING,
    TARGET,
    VIEW_TYPES,
)

CLEANED_VIEW_NAME = "{split}_cleaned"
FEATURE_VIEW_NAME = "{split}_features_v{view}"

CLEANED_EXPRESSIONS = {
    ID: ID,
    "gender": "gender",
    "is_loyal_customer": flag("customer_type", "Loyal Customer"),
    "age": "age",
    "is_personal_travel": flag("type_of_travel", "Personal Travel"),
    "class": "travel_class",
    "flight_distance": "flight_distance",
    **RATING_SOURCES,
    "departure_delay": RAW_DEPARTURE_DELAY,
    # The delays are correlated, so impute a missing arrival delay with the departure delay.
    "arrival_delay": f"coalesce({round_to_bigint(RAW_ARRIVAL_DELAY)}, {RAW_DEPARTURE_DELAY})",
    TARGET: flag("satisfaction", "satisfied"),
}


def _passthrough(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _impute_skipped_ratings(*ratings: str) -> dict[str, str]:
    """Replace 0 ("not applicable") with a neutral 3 so it is not treated as the lowest rating."""
    return {
        name: replace_value(name, SKIPPED_RATING, NEUTRAL_RATING) for name in ratings
    }


def _mean_rating(ratings: Sequence[str]) -> str:
    return row_mean(list(_impute_skipped_ratings(*ratings).values()))


_CORE = _passthrough("is_loyal_customer", "is_personal_travel", "arrival_delay", TARGET)
_BUSINESS_CLASS = {"is_business_class": flag("class", "Business")}
_DIGITAL_RATINGS = ("online_boarding", "wifi_service")
REDUCED_RATINGS = tuple(
    sorted((*CABIN_RATINGS, *SERVICE_RATINGS, *_DIGITAL_RATINGS, "convenient_time"))
)
_COMPACT = {
    **_CORE,
    **_impute_skipped_ratings(*_DIGITAL_RATINGS),
    **_BUSINESS_CLASS,
    "cabin_rating": _mean_rating(CABIN_RATINGS),
    "service_rating": _mean_rating(SERVICE_RATINGS),
}

FEATURE_VIEWS = {
    1: _passthrough(
        *(name for name in CLEANED_EXPRESSIONS if name not in (ID, "gender"))
    ),
    2: {**_CORE, **_impute_skipped_ratings(*REDUCED_RATINGS), **_BUSINESS_CLASS},
    3: _COMPACT,
    4: {name: sql for name, sql in _COMPACT.items() if name != "arrival_delay"},
}


def _select_list(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def clean(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select ``carry``, then the cleaned columns: short names, 0/1 flags, rounded arrival delay."""
    require_columns(raw_df, [*carry, *RAW_TYPES])
    return raw_df.selectExpr(*map(quoted, carry), *_select_list(CLEANED_EXPRESSIONS))


def feature_view(
    cleaned_df: DataFrame, view: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Select the ``carry`` columns, followed by the columns of feature view number ``view``.

    Columns that the view drops are still required, as a missing one indicates schema drift.
    """
    require_columns(cleaned_df, [*carry, *CLEANED_EXPRESSIONS])
    return cleaned_df.selectExpr(
        *map(quoted, carry), *_select_list(FEATURE_VIEWS[view])
    )


def publish_views(
    spark: SparkSession,
    raw_tables: Mapping[str, str],
    database: str | None = None,
    views: Sequence[int] = tuple(FEATURE_VIEWS),
    feature_view_name: str = FEATURE_VIEW_NAME,
) -> list[str]:
    """Create or replace each split's cleaned view, then its feature views; return their names.

    ``raw_tables`` maps each split to its raw table's SQL identifier. The views are persisted in
    ``database`` if given, and are otherwise session-scoped temporary views.
    """
    prefix = f"{database}." if database else ""
    definitions = []
    for split, raw_table in raw_tables.items():
        require_columns(spark.table(raw_table), RAW_TYPES)
        cleaned_view = prefix + CLEANED_VIEW_NAME.format(split=split)
        definitions.append((cleaned_view, CLEANED_EXPRESSIONS, raw_table))
        for view in views:
            name = prefix + feature_view_name.format(split=split, view=view)
            definitions.append((name, FEATURE_VIEWS[view], cleaned_view))

    names = [name for name, _, _ in definitions]
    if len(set(names)) < len(names):
        raise ValueError(
            f"{feature_view_name!r} would give several views the same name"
        )
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    for name, columns, source in definitions:
        select_list = ", ".join(_select_list(columns))
        spark.sql(
            f"CREATE OR REPLACE {view_type} {name} AS SELECT {select_list} FROM {source}"
        )
    return names


def cast_registered(df: DataFrame, types: Mapping[str, str] = VIEW_TYPES) -> DataFrame:
    """Cast the columns listed in ``types`` (case-sensitive), leaving the others unchanged."""
    casts = {name: col(name).cast(types[name]) for name in df.columns if name in types}
    return df.withColumns(casts)


def enforce_types(df: DataFrame, types: Mapping[str, str] = VIEW_TYPES) -> DataFrame:
    """Cast the registered columns and list the bigint ones that are null in ``null_columns``."""
    typed_df = cast_registered(df, types)
    required = sorted(name for name in df.columns if types.get(name) == "bigint")
    has_nulls = expr(
        " OR ".join(f"{quoted(name)} IS NULL" for name in required) or "false"
    )
    names_if_null = array(*(when(isnull(name), name) for name in required))
    null_columns = array_compact(names_if_null.cast("array<string>"))
    return typed_df.withColumn(
        "null_columns", when(has_nulls, null_columns).otherwise(array())
    )
