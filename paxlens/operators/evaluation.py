"""Binary classification metrics, computed for any number of groups at once.

The operators take *outcomes*: rows with the group keys, a ``margin``, and the counts of
``positives`` and ``negatives`` with that margin. A margin above 0 predicts the positive class.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
)

from paxlens.functions.columns import posexplode_nonempty, literal_array, ratio_or_zero
from paxlens.functions.frames import partial_sums
from paxlens.operators.ordering import (
    SLICE_COLUMN,
    with_running_totals,
    range_partition_and_sort,
    with_partition_running_totals,
)
from paxlens.operators.profile import MAX_SKETCHES
from paxlens.schema import ID, TARGET
from paxlens.session import checkpoint

METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "auc")
METRIC_TYPES = {**dict.fromkeys(METRICS, "double"), "support": "bigint"}

# Each class is approximated by this many quantiles, with a rank error of 1 / SKETCH_ACCURACY.
# The error in its distribution is at most 1/8,000 + 1/20,000, and the AUC error twice that.
SKETCH_POINTS = 4_000
SKETCH_ACCURACY = 20_000

OUTCOMES_PER_TASK = 1_500_000

_CONFUSION_SUMS = {
    "n_positive": "positives",
    "n_negative": "negatives",
    "true_positives": "if(margin > 0, positives, 0)",
    "false_positives": "if(margin > 0, negatives, 0)",
}


def _build_sum_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [
        expr(f"coalesce(sum({sql}), 0) AS {name}") for name, sql in expressions.items()
    ]


def _choose_partition_count(outcomes: DataFrame, n_outcomes: int | None) -> int | None:
    """Return a partition count that bounds the rows per task, or None for the session default."""
    if n_outcomes is None:
        return None
    parallelism = outcomes.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(n_outcomes / OUTCOMES_PER_TASK))


def aggregate_by_margin(
    outcomes: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    n_outcomes: int | None = None,
) -> DataFrame:
    """Sum outcomes by group and margin, using map-side aggregation to handle skewed margins.

    A model with many inputs gives nearly every row a distinct margin. Pass ``n_outcomes``, the
    input row count, to limit each task to about ``OUTCOMES_PER_TASK`` rows.
    """
    group_cols = (*keys, "margin")
    sum_cols = ("positives", "negatives", *carry)
    n_partitions = _choose_partition_count(outcomes, n_outcomes)
    partial_df = partial_sums(outcomes, group_cols, sum_cols)
    shuffled_df = (
        partial_df.repartition(n_partitions, *group_cols)
        if n_partitions
        else partial_df.repartition(*group_cols)
    )
    return shuffled_df.groupBy(*group_cols).agg(
        *_build_sum_columns({name: name for name in sum_cols})
    )


def confusion_counts(outcomes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, ``true_positives`` and ``false_positives`` per group."""
    return outcomes.groupBy(*keys).agg(*_build_sum_columns(_CONFUSION_SUMS))


def ranking_summary(
    outcomes: DataFrame,
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
    n_outcomes: int | None = None,
) -> DataFrame:
    """Compute confusion counts, ``n_margins``, the exact ``auc`` and sums of ``carry`` per group.

    The AUC is the fraction of positive-negative pairs that the margin ranks correctly, with ties
    counting as half. Pairs are counted without being materialized: first within each range
    partition of margins, then across partitions using one row per partition.
    """
    margin_counts = aggregate_by_margin(outcomes, keys, carry, n_outcomes)
    sorted_df = range_partition_and_sort(
        margin_counts, keys, ["margin"], _choose_partition_count(outcomes, n_outcomes)
    )
    partition_sums = {
        **_CONFUSION_SUMS,
        **{name: name for name in carry},
        "n_margins": "1L",
        "wins": "positives * (negatives_tally + negatives / 2)",
    }
    partition_stats = (
        with_partition_running_totals(sorted_df, ["negatives"])
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *_build_sum_columns(partition_sums),
            F.min("negatives_tally").alias("of_other_groups"),
        )
    )

    running_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    group_sums = {
        **{name: name for name in partition_sums},
        "wins": "wins + double(n_positive) * (negatives_so_far - n_negative - of_other_groups)",
    }
    return (
        partition_stats.withColumn(
            "negatives_so_far", F.sum("n_negative").over(running_window)
        )
        .groupBy(*keys)
        .agg(*_build_sum_columns(group_sums))
        .withColumn("auc", expr("try_divide(wins, double(n_positive) * n_negative)"))
        .drop("wins")
    )


def paired_auc_changes(
    scored_df: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute ``auc_change`` and its ``standard_error`` per model ``pair`` index (DeLong, 1988).

    ``scored_df`` has an id, the label and the ``margins`` of all models. A row's *placement value*
    under a model is the fraction of the other class that it is ranked correctly against. It is
    computed once per distinct margin, and adaptive query execution handles skew in the join.
    """
    exploded_df = checkpoint(scored_df).select(
        ID, TARGET, posexplode_nonempty("margins", "model", "margin")
    )
    outcomes = exploded_df.selectExpr(
        "*", f"{TARGET} AS positives", f"1 - {TARGET} AS negatives"
    )
    count_cols = ["positives", "negatives"]
    ranked_df = with_running_totals(
        aggregate_by_margin(outcomes, ["model"]), ["model"], ["margin"], count_cols
    )
    shares_below = (
        f"try_divide({c}_before + {c} / 2, {c}_total) AS {c}_below" for c in count_cols
    )
    placement_sql = f"if({TARGET} = 1, negatives_below, 1 - positives_below)"
    models = sorted({model for pair in pairs for model in pair})
    placement_diffs = array(*(expr(f"standing_{b} - standing_{a}") for a, b in pairs))
    # Avoid a broadcast join: both sides grow with the table, and checkpoint sizes are only estimates.
    return (
        exploded_df.hint("merge")
        .join(
            ranked_df.selectExpr("model", "margin", *shares_below), ["model", "margin"]
        )
        .groupBy(ID, TARGET)
        .agg(
            *(
                expr(f"max({placement_sql}) FILTER (WHERE model = {m}) standing_{m}")
                for m in models
            )
        )
        .select(TARGET, posexplode(placement_diffs).alias("pair", "change"))
        .groupBy("pair", TARGET)
        .agg(expr("avg(change) AS mean"), expr("var_samp(change) / count(*) AS noise"))
        .groupBy("pair")
        .agg(
            expr(f"max(mean) FILTER (WHERE {TARGET} = 1) AS auc_change"),
            expr("if(count(noise) = 2, sqrt(sum(noise)), NULL) AS standard_error"),
        )
    )


def support() -> Column:
    """Return a group's total row count from its confusion counts."""
    return expr("n_positive + n_negative")


def accuracy() -> Column:
    """Return the fraction of correct predictions from a group's confusion counts."""
    return try_divide(expr("true_positives + n_negative - false_positives"), support())


def _class_scores(label: int) -> dict[str, Column]:
    """Return precision, recall and F1 for one class from a group's confusion counts."""
    if label == 1:
        correct = col("true_positives")
        actual = col("n_positive")
        predicted = expr("true_positives + false_positives")
    else:
        correct = expr("n_negative - false_positives")
        actual = col("n_negative")
        predicted = expr("n_negative - false_positives + n_positive - true_positives")
    return {
        "precision": ratio_or_zero(correct, predicted),
        "recall": ratio_or_zero(correct, actual),
        "f1": ratio_or_zero(2 * correct, predicted + actual),
    }


def _macro_scores() -> dict[str, Column]:
    negative = _class_scores(0)
    positive = _class_scores(1)
    return {name: (negative[name] + positive[name]) / 2 for name in positive}


def _weighted_scores() -> dict[str, Column]:
    negative = _class_scores(0)
    positive = _class_scores(1)

    def weighted_average(name: str) -> Column:
        total = negative[name] * col("n_negative") + positive[name] * col("n_positive")
        return ratio_or_zero(total, support())

    # Weighted recall equals accuracy. Reuse the expression so the two always round identically.
    recall = coalesce(accuracy(), lit(0.0))
    return {
        "precision": weighted_average("precision"),
        "recall": recall,
        "f1": weighted_average("f1"),
    }


def score_report(
    outcomes: DataFrame, keys: Sequence[str] = (), n_outcomes: int | None = None
) -> DataFrame:
    """Compute accuracy, support-weighted precision, recall and F1, AUC and support per group."""
    return ranking_summary(outcomes, keys, n_outcomes=n_outcomes).select(
        *keys,
        accuracy().alias("accuracy"),
        *(
            score.alias(f"weighted_{name}")
            for name, score in _weighted_scores().items()
        ),
        "auc",
        support().alias("support"),
    )


def class_report(outcomes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build a classification report per group: a row per class, plus macro and weighted averages."""

    def build_row(name: str, scores: Mapping[str, Column], row_count: Column) -> Column:
        score_cols = (
            score.alias(f"{metric}_score") for metric, score in scores.items()
        )
        return struct(lit(name).alias("line"), *score_cols, row_count.alias("support"))

    report_rows = array(
        build_row("0", _class_scores(0), col("n_negative")),
        build_row("1", _class_scores(1), col("n_positive")),
        build_row("macro avg", _macro_scores(), support()),
        build_row("weighted avg", _weighted_scores(), support()),
    )
    return confusion_counts(outcomes, keys).select(*keys, inline(report_rows))


def confusion_table(outcomes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return all four cells of each group's confusion matrix as counts and percentages."""
    cells_sql = f"""stack(4,
        0L, 0L, n_negative - false_positives,
        0L, 1L, false_positives,
        1L, 0L, n_positive - true_positives,
        1L, 1L, true_positives) AS ({TARGET}, prediction, n)"""
    return (
        confusion_counts(outcomes, keys)
        .select(*keys, expr(cells_sql), support().alias("support"))
        .withColumn("percent", expr("try_divide(100D * n, support)"))
        .drop("support")
    )


def roc_points(outcomes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each group's exact ROC curve, starting at (0, 0) with a null threshold.

    A point between two equal steps is collinear with its neighbours and is dropped, unless it has
    the highest threshold.
    """
    margin_counts = aggregate_by_margin(outcomes, keys)
    if not keys:
        # Add a zero-length step so that empty input still produces the point (0, 0).
        margin_counts = margin_counts.union(
            outcomes.sparkSession.sql("VALUES (double(NULL), 0L, 0L)")
        )
    steps_df = with_running_totals(
        margin_counts, keys, [desc("margin")], ["positives", "negatives"]
    )
    # Emit the start and end point of each step. Grouping by point then pairs adjacent steps
    # without a window across partitions.
    endpoints_sql = """stack(2,
        negatives_before, positives_before, NULL,
        negatives_before + negatives, positives_before + positives, margin
    ) AS (fp, tp, threshold)"""
    points_df = (
        steps_df.selectExpr("*", endpoints_sql)
        .groupBy(*keys, "fp", "tp", "negatives_total", "positives_total")
        .agg(
            F.max("threshold").alias("threshold"),
            expr(
                "count(*) = 1 OR min(positives_before + negatives_before) = 0 AS is_end"
            ),
            expr(
                "min(positives) < max(positives) OR min(negatives) < max(negatives) AS is_bend"
            ),
        )
    )
    return points_df.filter("is_end OR is_bend").select(
        *keys,
        col("fp").alias("false_positives"),
        col("tp").alias("true_positives"),
        "threshold",
        try_divide("fp", "negatives_total").alias("fpr"),
        try_divide("tp", "positives_total").alias("tpr"),
    )


def sketched_roc(scored_df: DataFrame, label: str = TARGET) -> DataFrame:
    """Approximate the AUC and the ROC curve, at 1% steps of false positive rate, in one pass.

    ``scored_df`` has one row per respondent with its ``margin``. Only a quantile sketch per class
    is shuffled, and all later steps work on ``2 * SKETCH_POINTS`` rows.
    """
    probabilities = literal_array(
        [(i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)], "double"
    )
    by_label = scored_df.coalesce(MAX_SKETCHES).groupBy(label)
    sketches_df = by_label.agg(
        count("*").alias("n"),
        percentile_approx("margin", probabilities, SKETCH_ACCURACY).alias("quantiles"),
    )
    quantiles_df = sketches_df.select(
        "*", posexplode("quantiles").alias("i", "margin")
    ).selectExpr(
        "margin",
        f"{label} AS positives",
        f"1 - {label} AS negatives",
        "if(i = 0, n, 0) AS n",
    )
    descending_window = Window.orderBy(desc("margin"))
    curve_df = aggregate_by_margin(quantiles_df, [], ["n"]).select(
        "*",
        F.sum("positives").over(descending_window).alias("tp"),
        F.sum("negatives").over(descending_window).alias("fp"),
    )
    binned_df = curve_df.groupBy(
        expr(f"ceil(100 * fp / {SKETCH_POINTS}) AS percent")
    ).agg(
        F.max("tp").alias("tp"),
        F.max("fp").alias("fp"),
        *_build_sum_columns({"n": "n", "wins": "negatives * (tp - positives / 2)"}),
    )
    summary_df = binned_df.selectExpr(
        "collect_list(struct(percent, tp)) AS reached",
        "try_divide(sum(wins), max(tp) * max(fp)) AS auc",
        "coalesce(sum(n), 0) AS n",
    )
    max_tp_sql = (
        "array_max(transform(reached, r -> if(r.percent <= fpr_percent, r.tp, 0)))"
    )
    return summary_df.selectExpr(
        "*", "explode(sequence(0, 100)) AS fpr_percent"
    ).selectExpr(
        "fpr_percent",
        f"if(auc IS NULL, NULL, {max_tp_sql} / {SKETCH_POINTS}) AS tpr",
        "auc",
        "n",
    )
