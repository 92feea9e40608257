"""What-if analysis of service improvements and significance tests between model versions."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from paxlens.functions.columns import lookup_name, margin_to_probability
from paxlens.functions.frames import fill_missing_keys
from paxlens.operators.evaluation import paired_auc_changes
from paxlens.operators.views import FEATURE_VIEWS
from paxlens.plans.assessment import margins_of_cleaned
from paxlens.schema import (
    CABIN_RATINGS,
    ID,
    RATING_SCALE,
    SERVICE_RATINGS,
    TARGET,
    TEST,
    TRAIN,
)
from paxlens.session import ensure_min_partitions
from paxlens.sources.tables import read_cleaned, read_saved_model
from paxlens.versions import V3_0, VERSIONS, ModelVersion, accepts_version_names

# Maps a cleaned column to the SQL for its improved value. Skipped ratings stay unchanged.
INTERVENTIONS = {
    **{
        name: f"if({name} BETWEEN 1 AND {RATING_SCALE[-2]}, {name} + 1, {name})"
        for name in (
            "wifi_service",
            "online_boarding",
            *CABIN_RATINGS,
            *SERVICE_RATINGS,
        )
    },
    "class": "'Business'",
}
# Critical z-value for a two-sided test at the 5% significance level.
CRITICAL_VALUE = 1.96


@accepts_version_names
def service_improvement_effects(
    spark: SparkSession,
    data_dir: str,
    version: ModelVersion = V3_0,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank one-point rating increases and a class upgrade by predicted gain per travel type.

    Features are recomputed after each intervention. Respondents with identical before and after
    features are aggregated before scoring.
    """
    model = read_saved_model(spark, data_dir, version, model_dir)
    view = FEATURE_VIEWS[version.view]
    group_key = "is_personal_travel"
    intervention_id = col("lever")

    def build_features(prefix: str) -> dict:
        return {f"{prefix}_{name}": expr(view[name]) for name in model.columns}

    updates = {
        name: when(intervention_id == index, expr(sql)).otherwise(col(name))
        for index, (name, sql) in enumerate(INTERVENTIONS.items())
    }
    is_changed = greatest(
        *(~value.eqNullSafe(col(name)) for name, value in updates.items())
    )
    transitions_df = (
        ensure_min_partitions(read_cleaned(spark, data_dir, TRAIN))
        .withColumns(build_features("before"))
        .withColumn("lever", explode(lit(list(range(len(INTERVENTIONS))))))
        .withColumns({"changed": is_changed, **updates})
        .withColumns(build_features("after"))
        .groupBy(
            "lever", group_key, *build_features("before"), *build_features("after")
        )
        .agg(count("*").alias("n"), count_if("changed").alias("n_changed"))
    )
    margin_before = model.margin(model.vector(lambda name: col(f"before_{name}")))
    margin_after = model.margin(model.vector(lambda name: col(f"after_{name}")))
    gain = col("n") * (margin_to_probability("after") - margin_to_probability("before"))
    effects_df = (
        transitions_df.withColumns({"before": margin_before, "after": margin_after})
        .groupBy(lookup_name(list(INTERVENTIONS), "lever").alias("lever"), group_key)
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_changed").alias("n_changed"),
            (F.sum(gain) / F.sum("n")).alias("mean_gain"),
            expr("sum(if(before <= 0 AND after > 0, n, 0)) AS n_won"),
            expr("sum(if(before > 0 AND after <= 0, n, 0)) AS n_lost"),
        )
    )
    # Round so that equal gains tie regardless of floating-point summation order.
    rank_window = Window.partitionBy(group_key).orderBy(
        F.round("mean_gain", 13).desc(), "lever"
    )
    return effects_df.withColumn("place", row_number().over(rank_window))


def version_auc_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pair of saved versions for a statistically significant difference in test AUC."""
    names = sorted(VERSIONS)
    margins = margins_of_cleaned(spark, data_dir, [VERSIONS[name] for name in names])
    test_df = ensure_min_partitions(read_cleaned(spark, data_dir, TEST))
    scored_df = test_df.select(ID, TARGET, margins.alias("margins"))
    pairs = list(itertools.combinations(range(len(names)), 2))
    return fill_missing_keys(
        paired_auc_changes(scored_df, pairs), "pair", range(len(pairs))
    ).select(
        lookup_name([names[a] for a, _ in pairs], "pair").alias("version_a"),
        lookup_name([names[b] for _, b in pairs], "pair").alias("version_b"),
        "auc_change",
        "standard_error",
        (F.abs("auc_change") > CRITICAL_VALUE * col("standard_error")).alias(
            "is_significant"
        ),
    )
