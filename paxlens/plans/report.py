"""The whole exploratory analysis as one job."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from paxlens.functions.frames import WEIGHT_COLUMN, MarginalCounts
from paxlens.plans import exploration, quality
from paxlens.schema import (
    CATEGORICAL_FEATURES,
    DELAYS,
    RATINGS,
    RAW_ARRIVAL_DELAY,
    RAW_DEPARTURE_DELAY,
    RAW_TYPES,
    TARGET,
    TRAIN,
)
from paxlens.session import (
    checkpoint,
    run_concurrently,
    output_folder,
    create_local_frame,
)
from paxlens.sources import snapshots
from paxlens.sources.tables import union_splits, read_cleaned, read_raw


def _single_column_groups(*columns: str) -> list[tuple[str]]:
    return [(name,) for name in columns]


# The sections about the train split, with the combinations of columns whose counts they need.
TRAIN_SECTIONS = {
    exploration.auto_bin_histograms: _single_column_groups("age", "flight_distance"),
    exploration.mean_rating_histogram: [("rating_total", "n_ratings")],
    exploration.delay_histograms: _single_column_groups(*DELAYS),
    exploration.log_delay_histogram: _single_column_groups("arrival_delay"),
    exploration.median_rating_counts: _single_column_groups("median_rating"),
    exploration.rating_outcome_shares: _single_column_groups(*RATINGS),
    exploration.category_outcome_shares: _single_column_groups(*CATEGORICAL_FEATURES),
    exploration.booking_wifi_satisfaction: [("online_booking_ease", "wifi_service")],
    exploration.travel_class_split: [("class", "is_personal_travel")],
}
# The checks of both splits, which need only the outline of a raw row.
RAW_PROFILE_SECTIONS = (
    exploration.missing_arrival_histogram,
    quality.column_summary,
    quality.missing_values,
    quality.arrival_delay_audit,
    quality.category_levels,
    quality.class_balance,
)
# Correlations and ids cannot be had from counts by value.
ROW_SECTIONS = (
    exploration.association_matrix,
    exploration.delay_correlation,
    quality.split_id_uniqueness,
)


def _train_counts(spark: SparkSession, data_dir: str) -> dict[Callable, dict]:
    rows = exploration.with_rating_summaries(read_cleaned(spark, data_dir, TRAIN))
    counts = MarginalCounts(rows, sum(TRAIN_SECTIONS.values(), []), TARGET)
    return {
        section: {"counted": counts.of(needs)}
        for section, needs in TRAIN_SECTIONS.items()
    }


def _outlines(spark: SparkSession, data_dir: str) -> dict[Callable, dict]:
    """Count raw rows by their text, their nulls, and what the audit asks about their delays."""
    arrival = RAW_ARRIVAL_DELAY
    departure = RAW_DEPARTURE_DELAY
    outline = {
        **{
            c: c if kind == "string" else f"nvl2({c}, 0L, NULL)"
            for c, kind in RAW_TYPES.items()
        },
        departure: f"if({arrival} IS NULL OR {departure} IS NULL, {departure}, 0)",
        arrival: f"int({arrival} != rint({arrival})) / 2",
    }
    raw = union_splits(lambda split: read_raw(spark, data_dir, split))
    grouped = raw.groupBy(
        "split", *(expr(sql).alias(name) for name, sql in outline.items())
    )
    counted = checkpoint(grouped.agg(count("*").alias(WEIGHT_COLUMN)))
    return dict.fromkeys(RAW_PROFILE_SECTIONS, {"counted": counted})


def _rows(_spark: SparkSession, _data_dir: str) -> dict[Callable, dict]:
    return dict.fromkeys(ROW_SECTIONS, {})


def eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the table behind every check and chart; return each section's stored size.

    Two scans give the counts that 15 of the 17 sections are made from. The further table
    ``split_id_uniqueness`` says whether each split has one row per respondent.
    """
    folder = output_folder(spark, out_dir, "report")

    def write(task: tuple[Callable, Mapping]) -> tuple[str, int, int]:
        section, shared = task
        table = section(spark, data_dir, **shared)
        stored = snapshots.publish(table, f"{folder}/{section.__name__}")
        return section.__name__, stored.count(), len(stored.columns)

    def write_all(prepare: Callable) -> list[tuple[str, int, int]]:
        return run_concurrently(spark, write, prepare(spark, data_dir).items())

    *sizes, _ids = sum(
        run_concurrently(spark, write_all, [_train_counts, _outlines, _rows]), []
    )
    return create_local_frame(
        spark, sizes, "section string, n_rows bigint, n_columns int"
    )
