"""A fitted classifier that combines preprocessing and boosted trees in one model."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit

from paxlens.functions.frames import require_columns, union_with_label
from paxlens.models.binning import GROUP, learn_encoders, learn_thresholds, value_counts
from paxlens.models.boosting import fit_boosted_trees
from paxlens.models.cells import CellTable, TrainingSet
from paxlens.models.ensemble import Tree, TreeEnsemble
from paxlens.models.growth import BoostingParams, SupersetFit
from paxlens.models.leaves import SlotLayout
from paxlens.operators.preprocessing import Moments, OneHotEncoder, Preprocessor, Scaler
from paxlens.schema import TARGET
from paxlens.session import checkpoint, run_concurrently
from paxlens.versions import FeatureSet


@dataclass(frozen=True)
class Classifier:
    """A preprocessor, a tree ensemble over its output vector, and the training parameters."""

    preprocessor: Preprocessor
    params: BoostingParams
    ensemble: TreeEnsemble

    @property
    def columns(self) -> list[str]:
        """The feature columns required for scoring."""
        return list(self.preprocessor.features.columns)

    @property
    def n_cells(self) -> int:
        return self.ensemble.n_cells

    def margin(self) -> Column:
        """Return the log-odds of the positive class, computed from the raw feature columns."""
        return self.ensemble.margin(self.preprocessor.vector())

    def swapped_margins(
        self, columns: Sequence[str], replacement: Callable[[str], Column]
    ) -> Column:
        """Return a margin for each of ``columns``, with only that column read from ``replacement``."""
        return self.unscaled().swapped_margins(columns, replacement)

    def unscaled(self) -> TreeEnsemble:
        """Return the ensemble with thresholds in the original feature units, for explanations."""
        # Round to 12 significant digits to remove floating-point error from the scaling round trip.
        return _rescale_ensemble(
            self.ensemble,
            self.preprocessor,
            lambda t, m: float(f"{t * m.scale + m.mean:.12g}"),
        )

    def to_dict(self) -> dict:
        return {
            "params": asdict(self.params),
            "preprocessing": self.preprocessor.to_dict(),
            "trees": self.ensemble.to_records(),
        }

    @classmethod
    def from_dict(cls, data: Mapping) -> Classifier:
        preprocessor = Preprocessor.from_dict(data["preprocessing"])
        ensemble = TreeEnsemble.from_records(preprocessor.inputs, data["trees"])
        return cls(preprocessor, BoostingParams(**data["params"]), ensemble)


def _rescale_ensemble(
    ensemble: TreeEnsemble,
    preprocessor: Preprocessor,
    convert: Callable[[float, Moments], float],
) -> TreeEnsemble:
    trees = [Tree(tree.tree_no, tree.nodes.copy()) for tree in ensemble.trees]
    moments = {
        ensemble.names.index(name): m
        for name, m in preprocessor.scaler.moments.items()
        if m.n
    }
    for _, nodes in trees:
        splits = zip(nodes["input"].tolist(), nodes["threshold"].tolist())
        nodes["threshold"] = [
            convert(t, moments[i]) if i in moments else t for i, t in splits
        ]
    return TreeEnsemble(ensemble.inputs, trees)


class Trainer:
    """Prepares training data once, in three scans, for reuse across fits.

    ``group`` gives each row's zero-based group ID, and each of ``sets`` lists the groups of one
    training set. A set's scaling, category levels and thresholds are learned from its rows only.
    ``binning_params`` supplies ``n_bins`` and ``max_levels`` for all fits.
    """

    def __init__(
        self,
        df: DataFrame,
        features: FeatureSet,
        binning_params: BoostingParams,
        group: Column | None = None,
        sets: Sequence[Sequence[int]] = ((0,),),
        label: str = TARGET,
    ):
        require_columns(df, [*features.columns, label])
        df = df.withColumn(GROUP, lit(0) if group is None else group)
        self._features = features
        self._sets = sets
        self._n_bins = binning_params.n_bins
        self._last_fit: tuple[list, list, list] = [], [], []

        def fit_bins() -> None:
            counts = value_counts(df, features, sets)
            counts = checkpoint(counts) if features.categorical else counts
            *self._encoders, self._all_levels = learn_encoders(
                df, counts, features, len(sets), binning_params.max_levels
            )
            self._thresholds = learn_thresholds(counts, binning_params.n_bins)
            self._stored = SlotLayout(
                list(map(self._stored_thresholds, features.columns))
            )
            codes = {name: self._all_levels.code(name) for name in features.categorical}
            vector = array(
                *(codes.get(c, col(c)).cast("double") for c in features.columns)
            )
            self._cells = CellTable.of(df, vector, label, self._stored)

        def fit_scalers() -> None:
            moments = df.groupBy(GROUP).agg(
                count("*"), *map(Moments.of, features.numeric)
            )
            group_scalers = {
                row[GROUP]: Scaler.from_row(row, features.numeric)
                for row in moments.collect()
            }
            empty_scaler = Scaler(dict.fromkeys(features.numeric, Moments()))
            self._scalers = [
                reduce(Scaler.merge, (group_scalers.get(g, empty_scaler) for g in s))
                for s in sets
            ]

        run_concurrently(df.sparkSession, lambda step: step(), [fit_bins, fit_scalers])

    def fit(
        self, param_grid: Sequence[BoostingParams], features: FeatureSet | None = None
    ) -> list[list[Classifier]]:
        """Fit each parameter set on each training set, using all features or a subset.

        ``result[i][j]`` corresponds to ``sets[i]`` and ``param_grid[j]``. Scaling is monotonic, so
        trees are grown on unscaled features and their thresholds are scaled afterwards.
        A fit on a subset of the previous fit's features reuses the trees that would not change.
        """
        if any(params.n_bins != self._n_bins for params in param_grid):
            raise ValueError(f"these rows were prepared for n_bins={self._n_bins}")
        features, cells = features or self._features, self._cells
        if features != self._features:
            cells = cells.narrowed(
                list(map(self._features.columns.index, features.columns))
            )
        preprocessors = [
            Preprocessor(
                features,
                Scaler({name: scaler.moments[name] for name in features.numeric}),
                OneHotEncoder(
                    {name: encoder.levels[name] for name in features.categorical}
                ),
            )
            for scaler, encoder in zip(self._scalers, self._encoders)
        ]
        sets = [self._training_set(*item) for item in enumerate(preprocessors)]
        trees_by_set = fit_boosted_trees(
            cells, sets, param_grid, self._wider_fits(param_grid, preprocessors)
        )
        self._last_fit = list(param_grid), preprocessors, trees_by_set

        def build_classifier(
            preprocessor: Preprocessor, params: BoostingParams, trees: list
        ) -> Classifier:
            unscaled = TreeEnsemble(preprocessor.inputs, trees)
            scaled = _rescale_ensemble(
                unscaled, preprocessor, lambda t, m: (t - m.mean) / m.scale
            )
            return Classifier(preprocessor, params, scaled)

        return [
            [
                build_classifier(preprocessor, params, trees)
                for params, trees in zip(param_grid, trees_by_params)
            ]
            for preprocessor, trees_by_params in zip(preprocessors, trees_by_set)
        ]

    def _wider_fits(
        self,
        param_grid: Sequence[BoostingParams],
        preprocessors: Sequence[Preprocessor],
    ) -> list[SupersetFit]:
        """Return the previous fit's models if their trees are candidates for reuse.

        That fit must have had the same parameters and a strict superset of the inputs, in order.
        """
        (prev_param_grid, *prev_fit), superset_fits = self._last_fit, []
        for preprocessor, prev_preprocessor, trees_by_params in zip(
            preprocessors, *prev_fit
        ):
            inputs, prev_inputs = list(preprocessor.inputs), list(
                prev_preprocessor.inputs
            )
            is_strict_subset = inputs != prev_inputs and inputs == [
                x for x in prev_inputs if x in inputs
            ]
            if not is_strict_subset or list(param_grid) != prev_param_grid:
                return []
            positions = np.array(
                [inputs.index(x) if x in inputs else -1 for x in prev_inputs]
            )
            superset_fits.extend(
                SupersetFit(trees, positions) for trees in trees_by_params
            )
        return superset_fits

    def _stored_thresholds(self, name: str) -> list[float]:
        if name in self._features.categorical:
            return list(range(len(self._all_levels.levels[name]) + 1))
        column = self._features.columns.index(name)
        return [
            t
            for set_id in range(len(self._sets))
            for t in self._thresholds[set_id, column]
        ]

    def _training_set(self, set_id: int, preprocessor: Preprocessor) -> TrainingSet:
        """Build a training set with lookup tables from stored bins to its slots.

        A stored bin lies within a single bin of every set, so its upper edge can represent it.
        """
        thresholds, bin_values = [], []
        for name, level in preprocessor.inputs:
            column = self._features.columns.index(name)
            values = self._stored.upper_edge[self._stored.input_of == column]
            if level is None:
                thresholds.append(self._thresholds[set_id, column])
            else:
                thresholds.append([0.5])
                values = 1.0 * (
                    values == self._all_levels.levels[name].index(level) + 1
                )
            bin_values.append(values)
        layout = SlotLayout(thresholds)
        columns = [
            preprocessor.features.columns.index(name) for name, _ in preprocessor.inputs
        ]
        lookups = [layout.slots_of(*item) for item in enumerate(bin_values)]
        return TrainingSet(self._sets[set_id], layout, columns, lookups)


def fit_classifiers(
    dfs: Sequence[DataFrame],
    features: FeatureSet,
    params: BoostingParams,
    label: str = TARGET,
) -> list[Classifier]:
    """Fit one classifier per DataFrame, sharing the training passes."""
    combined_df = union_with_label(
        {i: df.select(*features.columns, label) for i, df in enumerate(dfs)}, GROUP
    )
    sets = [(group_id,) for group_id in range(len(dfs))]
    trainer = Trainer(combined_df, features, params, col(GROUP), sets, label)
    return [classifier for (classifier,) in trainer.fit([params])]


def fit_classifier(
    df: DataFrame, features: FeatureSet, params: BoostingParams, label: str = TARGET
) -> Classifier:
    """Fit one classifier on all rows of ``df``, treating null features as missing values."""
    return Trainer(df, features, params, label=label).fit([params])[0][0]
