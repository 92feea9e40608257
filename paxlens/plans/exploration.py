"""Exploratory analysis of passenger satisfaction: the aggregate tables used by the charts.

The full report passes ``counted`` to its sections: pre-aggregated, weighted rows that are used
instead of reading the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, when

from paxlens.functions.columns import global_row_number
from paxlens.functions.frames import fill_missing_keys, fill_missing_combinations
from paxlens.functions.rowwise import row_count, row_median, row_sum
from paxlens.operators import association, histograms, outcomes
from paxlens.operators.evaluation import ranking_summary, support
from paxlens.operators.ordering import percentile, rank_distinct_values
from paxlens.schema import (
    CATEGORICAL_FEATURES,
    DELAYS,
    NEUTRAL_RATING,
    NUMERIC_FEATURES,
    RATING_SCALE,
    RATINGS,
    RAW_ARRIVAL_DELAY,
    RAW_DEPARTURE_DELAY,
    SKIPPED_RATING,
    SPLITS,
    TARGET,
    TRAIN,
)
from paxlens.session import checkpoint
from paxlens.sources.tables import union_splits, read_cleaned, read_raw

# One-minute edges up to 9, then the upper 34 of 50 log-spaced edges from 1 to 1,600 minutes.
LOG_DELAY_EDGES = (*range(10), *(1600 ** (i / 49) for i in range(16, 50)))
# Minimum correlation strength at which two features are considered redundant.
REDUNDANCY_THRESHOLD = 0.5


def _read_train(
    spark: SparkSession, data_dir: str, counted: DataFrame | None = None
) -> DataFrame:
    return counted or read_cleaned(spark, data_dir, TRAIN)


def with_rating_summaries(cleaned_df: DataFrame) -> DataFrame:
    """Add the sum, count and median of each respondent's ratings."""
    summaries = {
        "rating_total": row_sum,
        "n_ratings": row_count,
        "median_rating": row_median,
    }
    return cleaned_df.withColumns(
        {name: expr(fn(RATINGS)) for name, fn in summaries.items()}
    )


def _read_raw_delays(
    spark: SparkSession, data_dir: str, counted: DataFrame | None = None
) -> DataFrame:
    raw_df = counted or union_splits(lambda split: read_raw(spark, data_dir, split))
    return raw_df.selectExpr(
        "split",
        f"{RAW_DEPARTURE_DELAY} AS departure",
        f"{RAW_ARRIVAL_DELAY} AS arrival",
    )


def _with_unsatisfied(counts: DataFrame) -> DataFrame:
    return counts.withColumn("n_unsatisfied", expr("n - n_satisfied"))


def rating_outcome_shares(
    spark: SparkSession, data_dir: str, *, counted: DataFrame | None = None
) -> DataFrame:
    """Compute the satisfaction rate per value for each of the 14 rating columns."""
    shares = outcomes.shares_by_value(_read_train(spark, data_dir, counted), RATINGS)
    return shares.withColumnRenamed("value", "rating")


def category_outcome_shares(
    spark: SparkSession, data_dir: str, *, counted: DataFrame | None = None
) -> DataFrame:
    """Compute the satisfaction rate for each level of gender, loyalty, travel type and class."""
    train_df = _read_train(spark, data_dir, counted)
    shares = outcomes.shares_by_value(train_df, CATEGORICAL_FEATURES, "string")
    return shares.withColumnRenamed("value", "level")


def travel_class_split(
    spark: SparkSession, data_dir: str, *, counted: DataFrame | None = None
) -> DataFrame:
    """Compute satisfaction rates by class and by travel type.

    Each feature is stratified by whether the other is business or non-business.
    """
    travel_type = expr(
        "if(is_personal_travel = 1, 'Personal Travel', 'Business Travel')"
    )
    return outcomes.shares_by_contrast(
        _read_train(spark, data_dir, counted).withColumn("travel_type", travel_type),
        [
            ("class", "Business", "travel_type"),
            ("travel_type", "Business Travel", "class"),
        ],
    )


def wifi_zero_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stacked shares of outcome, travel type, class and loyalty where wifi is rated 0."""
    zero_wifi_df = _read_train(spark, data_dir).filter(
        col("wifi_service") == SKIPPED_RATING
    )
    features = [TARGET, "is_personal_travel", "class", "is_loyal_customer"]
    return outcomes.stacked_shares(zero_wifi_df, features)


def zero_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare satisfaction rates at 0, 1 and the neutral value for each rating column.

    Shows whether a 0 behaves like the lowest rating or like a skipped question.
    """

    def build_rate_sql(*ratings: int) -> str:
        filter_clause = f"FILTER (WHERE value IN ({', '.join(map(str, ratings))}))"
        return f"sum(n_satisfied) {filter_clause} / sum(n) {filter_clause}"

    agg_exprs = (
        "sum(n) AS n_rated",
        f"sum(n) FILTER (WHERE value = {SKIPPED_RATING}) AS n_zero",
        *(
            f"{build_rate_sql(r)} AS satisfied_at_{r}"
            for r in (SKIPPED_RATING, 1, NEUTRAL_RATING)
        ),
        f"{build_rate_sql(SKIPPED_RATING, NEUTRAL_RATING)} AS satisfied_at_{NEUTRAL_RATING}_after",
    )
    counts = outcomes.counts_by_value(_read_train(spark, data_dir), RATINGS)
    effects = counts.groupBy("feature").agg(*map(expr, agg_exprs))
    return fill_missing_keys(effects, "feature", RATINGS, zero=["n_rated", "n_zero"])


def missing_arrival_histogram(
    spark: SparkSession, data_dir: str, *, counted: DataFrame | None = None
) -> DataFrame:
    """Count departure delays in five-minute bins up to 195 for rows with a null arrival delay."""
    width, max_delay = 5, 195
    counts = (
        _read_raw_delays(spark, data_dir, counted)
        .filter(f"arrival IS NULL AND departure BETWEEN 0 AND {max_delay}")
        .groupBy(
            "split",
            histograms.step_start("departure", width, max_delay).alias("bin_low"),
        )
        .agg(count("*").alias("n"))
    )
    bins = fill_missing_combinations(
        counts, {"split": SPLITS, "bin_low": range(0, max_delay, width)}
    )
    return bins.selectExpr("split", "bin_low", f"bin_low + {width} AS bin_high", "n")


def delay_histograms(
    spark: SparkSession, data_dir: str, *, counted: DataFrame | None = None
) -> DataFrame:
    """Compute the satisfaction rate per ten-minute bin of departure and arrival delay."""
    bins = histograms.fixed_width_histograms(
        _read_train(spark, data_dir, counted), DELAYS, width=10
    )
    return outcomes.with_satisfied_share(bins)


def auto_bin_histograms(
    spark: SparkSession, data_dir: str, *, counted: DataFrame | None = None
) -> DataFrame:
    """Compute the satisfaction rate per automatically sized bin of age and flight distance."""
    train_df = _read_train(spark, data_dir, counted)
    return outcomes.with_satisfied_share(
        histograms.automatic_histograms(train_df, ["age", "flight_distance"])
    )


def log_delay_histogram(
    spark: SparkSession, data_dir: str, *, counted: DataFrame | None = None
) -> DataFrame:
    """Compute the satisfaction rate by arrival delay, using one-minute then log-spaced bins."""
    train_df = _read_train(spark, data_dir, counted)
    bins = histograms.edge_histogram(train_df, "arrival_delay", LOG_DELAY_EDGES)
    return outcomes.with_satisfied_share(bins)


def mean_rating_histogram(
    spark: SparkSession, data_dir: str, *, counted: DataFrame | None = None
) -> DataFrame:
    """Count respondents by mean rating in 20 equal-width bins, in total and by outcome."""
    summary_df = counted or with_rating_summaries(_read_train(spark, data_dir))
    bins = histograms.mean_histogram(
        summary_df, "rating_total", "n_ratings", len(RATINGS), n_bins=20
    )
    return _with_unsatisfied(bins)


def median_rating_counts(
    spark: SparkSession, data_dir: str, *, counted: DataFrame | None = None
) -> DataFrame:
    """Count respondents by median rating, in total and by outcome."""
    summary_df = counted or with_rating_summaries(_read_train(spark, data_dir))
    return _with_unsatisfied(
        outcomes.outcome_counts(summary_df, "median_rating").dropna()
    )


def delay_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of departure and arrival delay in ten-minute bins up to 1,000."""
    width, max_delay = 10, 1000
    bin_starts = (
        histograms.step_start(delay, width, max_delay).alias(f"{delay}_low")
        for delay in ("departure", "arrival")
    )
    return (
        _read_raw_delays(spark, data_dir)
        .filter(
            f"departure BETWEEN 0 AND {max_delay} AND arrival BETWEEN 0 AND {max_delay}"
        )
        .groupBy("split", *bin_starts)
        .agg(count("*").alias("n"))
    )


def delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between raw departure and arrival delays per split."""
    covariance = "covar_pop(departure, arrival)"
    # Clamp the covariance so floating-point error cannot push the correlation outside [-1, 1].
    std_product = "nullif(sqrt(var_pop(departure) * var_pop(arrival)), 0)"
    pearson = (
        f"sign({covariance}) * least(abs({covariance}), {std_product}) / {std_product}"
    )
    correlations = (
        _read_raw_delays(spark, data_dir)
        .filter("departure IS NOT NULL AND arrival IS NOT NULL")
        .groupBy("split")
        .agg(count("*").alias("n_pairs"), expr(pearson).alias("correlation"))
    )
    return fill_missing_keys(correlations, "split", SPLITS, zero=["n_pairs"])


def _with_rates(counts: DataFrame) -> DataFrame:
    rates = {
        "mean_satisfied": outcomes.satisfied_share(),
        "sem": outcomes.standard_error(),
    }
    return counts.withColumns(rates).drop("n_satisfied")


def booking_wifi_satisfaction(
    spark: SparkSession, data_dir: str, *, counted: DataFrame | None = None
) -> DataFrame:
    """Compute the satisfaction rate and its standard error per booking and wifi rating pair."""
    group_cols = ["online_booking_ease", "wifi_service"]
    both_not_null = " AND ".join(f"{name} IS NOT NULL" for name in group_cols)
    rated_df = _read_train(spark, data_dir, counted).filter(both_not_null)
    label = format_string("%.2f\n(%.3f)", "mean_satisfied", "sem")
    rates = _with_rates(outcomes.outcome_counts(rated_df, *group_cols))
    return rates.withColumn("label", when(col("sem").isNotNull(), label))


def booking_wifi_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot response counts and satisfaction rates by booking rating and wifi rating."""
    pivot_names = {rating: f"wifi_{rating}" for rating in RATING_SCALE}
    train_df = _read_train(spark, data_dir)
    return outcomes.share_matrix(
        train_df, "online_booking_ease", "wifi_service", pivot_names
    )


def satisfaction_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute satisfaction rate, standard error and exact median arrival delay per flight distance.

    The median is computed from counts per delay value, which avoids shuffling all rows of a
    skewed route into one task.
    """
    route_key = "flight_distance"
    flights = _read_train(spark, data_dir).filter(col(route_key).isNotNull())
    counts = checkpoint(
        outcomes.outcome_counts(flights, route_key, expr("arrival_delay AS value"))
    )
    medians = (
        rank_distinct_values(counts, [route_key], weight="n")
        .groupBy(route_key)
        .agg(percentile(50).alias("median_arrival_delay"))
    )
    return _with_rates(outcomes.roll_up_counts(counts, route_key)).join(
        medians, route_key, "left"
    )


def association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise associations of the cleaned columns, choosing the measure by column type."""
    return association.association_matrix(
        _read_train(spark, data_dir), CATEGORICAL_FEATURES
    )


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated feature pairs and the weaker predictor of satisfaction in each."""
    train_df = _read_train(spark, data_dir)
    return association.redundant_pairs(
        train_df, NUMERIC_FEATURES, TARGET, REDUNDANCY_THRESHOLD
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by the distance of their univariate AUC from 0.5."""
    scores_df = outcomes.counts_by_value(
        _read_train(spark, data_dir), NUMERIC_FEATURES
    ).selectExpr(
        "feature",
        "value AS margin",
        "n_satisfied AS positives",
        "n - n_satisfied AS negatives",
    )
    aucs = ranking_summary(scores_df, ["feature"]).select(
        "feature", support().alias("n"), "auc"
    )
    # Round so that AUC and 1 - AUC tie despite floating-point error.
    separation = F.round(F.abs(col("auc") - 0.5), 14)
    filled_df = fill_missing_keys(aucs, "feature", NUMERIC_FEATURES, zero=["n"])
    return filled_df.withColumn(
        "place", global_row_number(separation.desc_nulls_last(), "feature")
    )
