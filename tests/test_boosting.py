"""Tests for distributed gradient-boosted tree training."""

import gc
import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from paxlens.models import boosting
from paxlens.models.classifier import (
    Classifier,
    Trainer,
    fit_classifier,
    fit_classifiers,
)
from paxlens.models.growth import MIN_HESSIAN, BoostingParams
from paxlens.schema import SPLITS
from paxlens.session import default_settings
from paxlens.sources.tables import read_features
from paxlens.versions import V2_1, V3_0, FeatureSet
from tests import brute_force
from tests.support import get_physical_plan, collect_rows

FEATURES = FeatureSet(("rating", "distance", "never"), ("class",), ("flag",))
PARAMS = BoostingParams(
    7, max_depth=5, learning_rate=0.3, num_leaves=11, min_child_samples=15
)
WIDE_PARAMS = BoostingParams(
    3, max_depth=9, learning_rate=0.1, num_leaves=90, min_child_samples=2
)


@pytest.fixture(scope="module")
def table():
    """Synthetic rows: a third have identical features, and a null rating predicts satisfaction."""
    rng, size = np.random.default_rng(8), 3000
    pdf = pd.DataFrame(
        {
            "rating": rng.choice([1, 2, 3, 4, 5, np.nan], size),
            "distance": 20.0 * rng.integers(0, 250, size),
            "never": np.nan,
            "class": rng.choice(["Business", "business", "Eco"], size),
            "flag": rng.integers(0, 2, size),
        }
    )
    pdf.iloc[: size // 3] = pdf.iloc[[0] * (size // 3)].to_numpy()
    signal = pdf.rating.fillna(6) - 3.5 + (pdf["class"] == "Business") * 2 - pdf.flag
    satisfied = signal + rng.logistic(size=size) > 0
    return pdf.assign(id=range(size), satisfied=satisfied.astype(int))


@pytest.fixture(scope="module")
def frame(spark, table):
    return spark.createDataFrame(table).replace(float("nan"), None)


@pytest.fixture(scope="module")
def fitted(frame):
    return Trainer(frame, FEATURES, PARAMS).fit([PARAMS, WIDE_PARAMS])[0]


def _trees(classifier):
    return [record["nodes"] for record in classifier.unscaled().to_records()]


def _margins(frame, model):
    return [
        margin for _, margin in sorted(collect_rows(frame.select("id", model.margin())))
    ]


def _score(residual, hessian):
    return residual**2 / np.maximum(hessian, MIN_HESSIAN)


def _best_gain(inputs, statistics, min_rows):
    """Return the best split gain over every feature, threshold and null direction.

    Each row of `statistics` is (residual, hessian, 1).
    """
    best_gain, total = -np.inf, statistics.sum(axis=0)
    for values in inputs.T:
        left_mask = values <= np.unique(values)[:, None]
        left = np.vstack([left_mask, left_mask | np.isnan(values)]) @ statistics
        is_valid = (
            np.minimum(left, total - left)[:, 1:] >= [MIN_HESSIAN, min_rows]
        ).all(axis=1)
        gains = _score(*left.T[:2]) + _score(*(total - left).T[:2]) - _score(*total[:2])
        best_gain = gains[is_valid].max(initial=best_gain)
    return best_gain


@pytest.mark.parametrize("which", [0, 1])
def test_splits_maximize_gain_and_leaf_values_are_newton_steps(
    table, frame, fitted, which
):
    params = fitted[which].params
    model = fitted[which].unscaled()
    labels = table.satisfied
    inputs = brute_force.model_inputs(frame, model.names).to_numpy()
    base_margin = np.log(labels.mean() / (1 - labels.mean()))
    margins = np.full(len(table), base_margin)
    assert len(model.trees) == params.n_estimators
    assert {len(nodes) for _, nodes in model.trees} == {2 * params.num_leaves - 1}
    for tree_no, nodes in model.trees:
        p = 1 / (1 + np.exp(-margins))
        statistics = np.column_stack([labels - p, p * (1 - p), np.ones(len(p))])

        def make_leaf(rows, depth):
            gain = _best_gain(inputs[rows], statistics[rows], params.min_child_samples)
            return rows, depth, gain if depth < params.max_depth else -np.inf

        leaves = {0: make_leaf(np.arange(len(p)), 0)}
        for right_node in range(2, len(nodes), 2):
            (node_id,) = np.flatnonzero(nodes["right_node"] == right_node)
            node = nodes[node_id]
            best = max(gain for _, _, gain in leaves.values())
            rows, depth, _ = leaves.pop(node_id)
            values = inputs[rows, node["input"]]
            left = np.where(
                np.isnan(values), node["null_left"], values <= node["threshold"]
            )
            subsets = rows[left], rows[~left], rows
            scores = [_score(*statistics[subset, :2].sum(axis=0)) for subset in subsets]
            assert [node["gain"], scores[0] + scores[1] - scores[2]] == pytest.approx(
                [best, best]
            )
            assert (node["n_rows"], node["left_node"]) == (len(rows), right_node - 1)
            leaves[right_node - 1] = make_leaf(rows[left], depth + 1)
            leaves[right_node] = make_leaf(rows[~left], depth + 1)
        for node_id, (rows, _, _) in leaves.items():
            step = (
                params.learning_rate
                * statistics[rows, 0].sum()
                / statistics[rows, 1].sum()
            )
            assert nodes[node_id]["leaf_value"] == pytest.approx(
                step + base_margin * (tree_no == 1)
            )
            margins[rows] += step


def test_learns_threshold_in_long_tail(spark, larger_sample_dir):
    train_df = read_features(spark, larger_sample_dir, "train", V2_1.view)
    delays_df = train_df.dropna(subset="arrival_delay")
    labeled_df = delays_df.withColumn(
        "satisfied", (delays_df.arrival_delay <= 240).cast("long")
    )
    model = fit_classifier(labeled_df, V2_1.features, BoostingParams(20))
    late_df = labeled_df.where("satisfied = 0")
    misclassified_df = labeled_df.where(
        (model.margin() > 0) != (labeled_df.satisfied == 1)
    )
    assert late_df.count() > 100 and misclassified_df.count() <= 2


def test_collects_only_aggregated_histograms_even_for_small_table(frame, monkeypatch):
    trainer = Trainer(frame, FEATURES, PARAMS)
    to_arrow = type(frame).toArrow
    collected = []

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(frame), "toArrow", spy_to_arrow)
    trainer.fit([BoostingParams(2, max_depth=2)])
    assert [(tbl.column_names, len(tbl)) for tbl in collected] == [
        (["model", "histogram"], 1)
    ] * 4


@pytest.mark.parametrize(("limit", "is_shuffled"), [(2**24, False), (100, True)])
def test_shuffles_only_large_histograms(frame, monkeypatch, limit, is_shuffled):
    trainer = Trainer(frame, FEATURES, PARAMS)
    to_arrow = type(frame).toArrow
    passes = []

    def spy_to_arrow(df):
        passes.append((get_physical_plan(df), to_arrow(df)))
        return passes[-1][1]

    monkeypatch.setattr(type(frame), "toArrow", spy_to_arrow)
    monkeypatch.setattr(boosting, "_n_tasks", lambda *_: 3)
    monkeypatch.setattr(boosting, "MAX_FETCHED_BYTES", limit)
    trainer.fit([BoostingParams(1, max_depth=1)])
    ((plan, collected),) = passes
    assert ("Exchange" in plan) == (len(collected) == 1) == is_shuffled


def test_dropping_finished_model_margins_does_not_affect_active_model(
    frame, monkeypatch
):
    trainer = Trainer(frame, FEATURES, PARAMS)
    original = boosting._partial_histograms
    n_models = []
    short_params = BoostingParams(1, max_depth=1)
    long_params = BoostingParams(4, max_depth=1)
    ((standalone_model,),) = trainer.fit([long_params])

    def spy_partial_histograms(blocks, *args):
        n_models.append(
            blocks.selectExpr("3 * length(margins) / length(counts)").first()[0]
        )
        return original(blocks, *args)

    monkeypatch.setattr(boosting, "_partial_histograms", spy_partial_histograms)
    monkeypatch.setattr(boosting, "CHECKPOINT_INTERVAL", 2)
    ((_, batched_model),) = trainer.fit([short_params, long_params])
    assert n_models == [2, 2, 1, 1] and _trees(batched_model) == _trees(
        standalone_model
    )


def test_histogram_pass_uses_planned_task_count_and_small_arrow_batches(
    spark, frame, monkeypatch
):
    trainer = Trainer(frame, FEATURES, PARAMS)
    original = boosting._add_up
    calls = []
    batch_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    partition_key = "spark.sql.files.maxPartitionBytes"

    def spy_add_up(partials, *sizes):
        calls.append((partials.rdd.getNumPartitions(), spark.conf.get(batch_key, None)))
        return original(partials, *sizes)

    monkeypatch.setattr(boosting, "_add_up", spy_add_up)
    monkeypatch.setattr(boosting, "_n_tasks", lambda *_: 2)
    with default_settings(spark, {partition_key: "2k"}):
        trainer.fit([BoostingParams(1, max_depth=1)])
        assert (
            spark.conf.get(partition_key, None),
            spark.conf.get(batch_key, None),
        ) == ("2k", None)
    assert calls == [(2, "1m")]


def test_histogram_pass_bounds_closure_size_and_gc_tracked_objects(frame, monkeypatch):
    trainer = Trainer(frame, FEATURES, PARAMS)
    map_in_arrow = type(frame).mapInArrow
    sizes = []

    def spy_map_in_arrow(df, func, schema):
        def run_with_gc_check(batches):
            yield from func(batches)
            if len(gc.get_objects()) > 30_000:
                raise RuntimeError("the worker's modules are scanned after every task")

        if schema != boosting.HISTOGRAM_SCHEMA:
            return map_in_arrow(df, func, schema)
        sizes.append(len(cloudpickle.dumps(func)))
        return map_in_arrow(df, run_with_gc_check, schema)

    monkeypatch.setattr(type(frame), "mapInArrow", spy_map_in_arrow)
    trainer.fit([BoostingParams(1, max_depth=2)])
    assert len(sizes) == 2 and max(sizes) < 8000


def test_margin_updates_between_checkpoints_survive_cache_eviction(
    spark, frame, monkeypatch
):
    trainer = Trainer(frame, FEATURES, PARAMS)
    params = BoostingParams(6, max_depth=1)
    ((expected,),), events = trainer.fit([params]), []
    original_advance = boosting.ScratchDirectory.advance
    original_add_up = boosting._add_up

    def spy_advance(*args):
        events.append("save")
        return original_advance(*args)

    def add_up_with_cache_eviction(*args):
        events.append("pass")
        if events.count("pass") == 4:
            spark.catalog.clearCache()
        return original_add_up(*args)

    monkeypatch.setattr(boosting.ScratchDirectory, "advance", spy_advance)
    monkeypatch.setattr(boosting, "_add_up", add_up_with_cache_eviction)
    monkeypatch.setattr(boosting, "CHECKPOINT_INTERVAL", 1)
    assert _trees(trainer.fit([params])[0][0]) == _trees(expected)
    assert events == ["save", *["pass"] * 5, "save", "pass"]


def test_dropping_feature_retrains_only_affected_trees(frame, monkeypatch):
    params = BoostingParams(8, 1, learning_rate=0.5)
    original = boosting._add_up
    passes = []
    df = frame.withColumns({f"constant_{n}": 0 * frame.flag for n in range(3)})
    features = replace(
        FEATURES, passthrough=("constant_0", "constant_1", "constant_2", "flag")
    )
    trainer = Trainer(df, features, params)
    subset = features.without("never", "flag")
    ((reduced,),), ((full,),) = trainer.fit([params], subset), trainer.fit([params])
    n_reused = [
        full.ensemble.names[nodes["input"][0]] for _, nodes in full.ensemble.trees
    ].index("flag")

    monkeypatch.setattr(
        boosting, "_add_up", lambda *args: passes.append(1) or original(*args)
    )
    assert _trees(trainer.fit([params], features.without("never"))[0][0]) == _trees(
        full
    )
    assert _trees(trainer.fit([params], subset)[0][0]) == _trees(reduced)
    assert n_reused > 0 and len(passes) == params.n_estimators - n_reused


def _fold_trees(df, features, param_sets):
    trainer = Trainer(
        df, features, PARAMS, (df.id % 3).cast("int"), [(0, 1), (1, 2), (0, 2)]
    )
    return [[_trees(model) for model in models] for models in trainer.fit(param_sets)]


def test_deduplicates_rows_across_folds_and_limits_tasks_per_model(
    table, frame, monkeypatch
):
    features = FEATURES.without("distance")
    original = boosting._partial_histograms
    calls = []

    def spy_partial_histograms(blocks, *args):
        sizes = blocks.selectExpr(
            "sum(length(counts)) / 24", "sum(length(margins)) / 8"
        ).first()
        histogram_counts_df = original(blocks, *args).groupBy("model").count()
        calls.append((*sizes, {n for _, n in collect_rows(histogram_counts_df)}))
        return original(blocks, *args)

    monkeypatch.setattr(boosting, "_partial_histograms", spy_partial_histograms)
    monkeypatch.setattr(boosting, "_n_tasks", lambda *_: 6)
    _fold_trees(frame, features, [BoostingParams(1, max_depth=1)] * 2)
    train_sets = (table[table.id % 3 != fold] for fold in range(3))
    n_distinct = sum(
        len(pdf.drop_duplicates(list(features.columns))) for pdf in train_sets
    )
    assert calls == [(n_distinct, 2 * n_distinct, {2})]


def test_empty_training_set_yields_constant_model_without_affecting_others(frame):
    params = BoostingParams(2, max_depth=2)
    empty_model, full_model = fit_classifiers(
        [frame.where("false"), frame], FEATURES, params
    )
    assert [len(nodes) for nodes in _trees(empty_model)] == [1, 1]
    assert _trees(full_model) == _trees(fit_classifier(frame, FEATURES, params))


def test_models_fitted_together_are_independent(frame, fitted):
    other_df = frame.where("class != 'Eco'").withColumns(
        {"rating": 0.7 * frame.rating, "satisfied": 1 - frame.satisfied}
    )
    first, second = fit_classifiers([other_df, frame], FEATURES, PARAMS)
    assert first.ensemble.names == [
        "rating",
        "distance",
        "never",
        "class (business)",
        "flag",
    ]
    assert _trees(second) == _trees(fitted[0])


def test_fit_on_feature_subset_matches_fit_from_scratch(frame):
    subset = FEATURES.without("distance")
    ((subset_model,),) = Trainer(frame, FEATURES, PARAMS).fit([PARAMS], subset)
    assert _trees(subset_model) == _trees(fit_classifier(frame, subset, PARAMS))


def test_reloaded_and_unscaled_models_preserve_margins(frame, fitted):
    expected = _margins(frame, fitted[1])
    reloaded = Classifier.from_dict(json.loads(json.dumps(fitted[1].to_dict())))
    assert _margins(frame, reloaded) == expected
    assert _margins(frame, fitted[1].unscaled()) == expected


@pytest.mark.parametrize(("condition", "sign"), [("satisfied = 1", 1), ("false", 0)])
def test_single_class_or_empty_input_yields_constant_model(frame, condition, sign):
    classifier = fit_classifier(
        frame.where(condition), FEATURES, BoostingParams(2, max_depth=2)
    )
    assert {np.sign(margin) for margin in _margins(frame, classifier)} == {sign}
    assert all(len(nodes) == 1 for nodes in _trees(classifier))


def test_holdout_auc_is_comparable_to_mllib(spark, sample_dir):
    train, test = (
        read_features(spark, sample_dir, split, V3_0.view) for split in SPLITS
    )
    model = fit_classifier(
        train, V3_0.features, BoostingParams(25, max_depth=4, learning_rate=0.2)
    )
    assembler = VectorAssembler(
        inputCols=list(V3_0.features.columns), outputCol="features"
    )
    gbt = GBTClassifier(
        labelCol="satisfied", maxIter=25, maxDepth=4, stepSize=0.2, seed=1
    )
    mllib_model = gbt.fit(assembler.transform(train.fillna(-9)))
    scored = mllib_model.transform(
        assembler.transform(test.withColumn("m", model.margin()).fillna(-9))
    )
    labels, margins, mllib_probs = zip(
        *collect_rows(
            scored.select("satisfied", "m", vector_to_array("probability")[1])
        )
    )
    assert brute_force.auc(labels, margins) > max(
        0.9, brute_force.auc(labels, mllib_probs) - 0.01
    )


@pytest.mark.parametrize(
    "change", [{"n_estimators": 0}, {"num_leaves": 1}, {"learning_rate": 0}]
)
def test_rejects_invalid_params(change):
    with pytest.raises(ValueError):
        replace(PARAMS, **change)
