"""Scaling and one-hot encoding: fitted with one aggregation, applied as a projection.

MLlib's transformers are unsuitable here. They divide by the sample standard deviation, cannot
preserve missing values and cannot drop an indicator for binary columns only.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    expr,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from paxlens.functions.columns import literal_array, quoted
from paxlens.functions.frames import aggregate_by_feature_value, require_columns
from paxlens.versions import FeatureSet, ModelInput

# Default cardinality limit, since each level adds a vector element to every row.
# A column with more levels is assumed to be free text.
MAX_LEVELS = 100_000


class Moments(NamedTuple):
    """Count, mean and population variance of a column, excluding null and NaN."""

    n: int = 0
    mean: float | None = None
    variance: float | None = None

    @staticmethod
    def of(column: str) -> Column:
        """Return an aggregate expression for a struct of the moments, aliased to ``column``."""
        value = f"nanvl(double({quoted(column)}), NULL)"
        # Reusing the count keeps 20 columns within the 100-field limit of whole-stage codegen.
        mean = f"try_divide(sum({value}), count({value}))"
        fields = f"count({value}) AS n, {mean} AS mean, var_pop({value}) AS variance"
        return expr(f"struct({fields}) AS {quoted(column)}")

    @property
    def std(self) -> float | None:
        return math.sqrt(self.variance) if self.n else None

    @property
    def scale(self) -> float:
        """The divisor for standardizing; a constant column is only centred."""
        return self.std or 1.0

    def merge(self, other: Moments) -> Moments:
        """Combine the moments of two datasets without rescanning either."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        both_constant = not (self.variance or other.variance)
        if both_constant and math.isclose(self.mean, other.mean, rel_tol=1e-12):
            # Keep the variance at zero so rounding error in the means cannot become the divisor.
            return self._replace(n=n)
        weight = other.n / n
        delta = other.mean - self.mean
        within_var = self.variance + weight * (other.variance - self.variance)
        return Moments(
            n,
            self.mean + weight * delta,
            within_var + weight * (1 - weight) * delta * delta,
        )


@dataclass(frozen=True)
class Scaler:
    """Standardizes columns using the fitted mean and population standard deviation."""

    moments: Mapping[str, Moments]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        if not columns:
            return cls({})
        return cls.from_row(df.agg(*map(Moments.of, columns)).first(), columns)

    @classmethod
    def from_row(cls, row: Row | Mapping, columns: Sequence[str]) -> Scaler:
        return cls({name: Moments(*row[name]) for name in columns})

    def merge(self, other: Scaler) -> Scaler:
        return Scaler(
            {
                name: stats.merge(other.moments[name])
                for name, stats in self.moments.items()
            }
        )

    def scaled(self, column: str) -> Column:
        """Return the standardized column, or all nulls if it had no values during fitting."""
        moments = self.moments[column]
        if not moments.n:
            return lit(None).cast("double")
        return expr(f"({quoted(column)} - ({moments.mean!r}D)) / {moments.scale!r}D")

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.moments})


def collect_levels(
    levels_df: DataFrame, columns: Sequence[str], max_levels: int
) -> list[Row]:
    """Collect one row per level of ``columns``, raising if there are more than ``max_levels``."""
    rows = levels_df.limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(
            f"{', '.join(columns)}: more levels than max_levels={max_levels}"
        )
    return rows


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encodes string or integer columns using the fitted levels, in ascending order."""

    levels: Mapping[str, Sequence]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
    ) -> OneHotEncoder:
        """Fit the levels, raising rather than truncating if the total exceeds ``max_levels``."""
        if not columns:
            return cls({})
        levels_df = (
            aggregate_by_feature_value(df, columns, "count(*) AS n", cast="string")
            .drop("n")
            .dropna()
        )
        return cls.of(df, columns, collect_levels(levels_df, columns, max_levels))

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple]
    ) -> OneHotEncoder:
        """Build an encoder from (column name, level string) pairs, parsed using ``df``'s schema."""
        parsers = {name: str if dtype == "string" else int for name, dtype in df.dtypes}
        return cls(
            {
                c: sorted(parsers[c](v) for name, v in pairs if name == c)
                for c in columns
            }
        )

    def code(self, column: str) -> Column:
        """Return the value's 1-based level index: 0 if unseen, null if the value is null."""
        return self._position(column, self.levels[column])

    @property
    def encoded_levels(self) -> dict[str, Sequence]:
        """The levels that get an indicator. Binary columns drop the redundant first level."""
        return {
            name: levels[1:] if len(levels) == 2 else levels
            for name, levels in self.levels.items()
        }

    @property
    def names(self) -> list[str]:
        """The indicator names in output order, such as ``class (Eco)``."""
        encoded = self.encoded_levels.items()
        return [
            ModelInput(name, level).name for name, levels in encoded for level in levels
        ]

    def indicators(self, strict: bool = False) -> Column:
        """Return all indicators as one array. Unseen values give zeros, or raise if ``strict``."""
        parts = [array().cast("array<int>")]
        for name, levels in self.encoded_levels.items():
            size = len(levels)
            # Every one-hot vector, and the all-zero vector, is a slice of this array.
            template = literal_array([0] * size + [1] + [0] * size, "int")
            position = self._position(name, levels)
            start = when(position > 0, size + 2 - position).otherwise(1)
            parts.append(F.slice(template, start, size))
        if not strict:
            return concat(*parts)
        message = concat(lit("unseen level among "), to_json(struct(*self.levels)))
        return when(self.n_unseen() > 0, raise_error(message)).otherwise(concat(*parts))

    def n_unseen(self) -> Column:
        """Count the non-null values in each row that were not seen during fitting."""
        return sum((self._is_unseen(name).cast("int") for name in self.levels), lit(0))

    def unseen_values(self, df: DataFrame) -> DataFrame:
        """Return the ``feature``, ``value`` and row count ``n`` of each unseen value."""
        unseen_df = df.withColumns(
            {c: when(self._is_unseen(c), col(c)) for c in self.levels}
        )
        return aggregate_by_feature_value(
            unseen_df, list(self.levels), "count(*) AS n", cast="string"
        ).dropna()

    def _is_unseen(self, column: str) -> Column:
        return self.code(column).eqNullSafe(0)

    @staticmethod
    def _position(column: str, levels: Sequence) -> Column:
        """Return the value's 1-based index in ``levels``: 0 if absent, null if it is null."""
        level_array = literal_array([str(level) for level in levels], "string")
        return array_position(level_array, col(column).cast("string")).cast("int")


@dataclass(frozen=True)
class Preprocessor:
    """Assembles a feature vector: scaled numerics, then indicators, then passthrough flags."""

    features: FeatureSet
    scaler: Scaler
    encoder: OneHotEncoder

    @classmethod
    def fit(
        cls, df: DataFrame, features: FeatureSet, max_levels: int = MAX_LEVELS
    ) -> Preprocessor:
        require_columns(df, features.columns)
        scaler = Scaler.fit(df, features.numeric)
        return cls(
            features, scaler, OneHotEncoder.fit(df, features.categorical, max_levels)
        )

    @property
    def inputs(self) -> tuple[ModelInput, ...]:
        return self.features.inputs(self.encoder.encoded_levels)

    @property
    def names(self) -> list[str]:
        """The names of the vector's elements, in order."""
        return [model_input.name for model_input in self.inputs]

    def vector(self) -> Column:
        groups = (
            array(*map(self.scaler.scaled, self.features.numeric)),
            self.encoder.indicators(),
            array(*self.features.passthrough),
        )
        return concat(*(group.cast("array<double>") for group in groups))

    def to_dict(self) -> dict:
        return {
            "features": asdict(self.features),
            "moments": dict(self.scaler.moments),
            "levels": dict(self.encoder.levels),
        }

    @classmethod
    def from_dict(cls, state: Mapping) -> Preprocessor:
        features = FeatureSet(
            **{role: tuple(names) for role, names in state["features"].items()}
        )
        scaler = Scaler.from_row(state["moments"], features.numeric)
        return cls(features, scaler, OneHotEncoder(state["levels"]))
