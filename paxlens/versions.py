"""Model versions with their feature views, feature sets and hyperparameter search spaces."""

from __future__ import annotations

import functools
import inspect
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from paxlens.schema import NUMERIC_FEATURES, RATINGS


class ModelInput(NamedTuple):
    """A single model input: a column, or the one-hot indicator for one of its levels."""

    column: str
    level: str | int | None = None

    @property
    def name(self) -> str:
        return self.column if self.level is None else f"{self.column} ({self.level})"


@dataclass(frozen=True)
class FeatureSet:
    """A model's columns grouped by preprocessing: standardized, one-hot encoded or passthrough."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    passthrough: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError("a feature set needs at least one column")
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"a column is listed twice in {self.columns}")

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical, *self.passthrough)

    def inputs(self, levels: Mapping[str, Sequence]) -> tuple[ModelInput, ...]:
        """Return the model's inputs in order, given the categorical levels to one-hot encode."""
        return (
            *map(ModelInput, self.numeric),
            *(
                ModelInput(name, level)
                for name in self.categorical
                for level in levels[name]
            ),
            *map(ModelInput, self.passthrough),
        )

    def without(self, *excluded: str) -> FeatureSet:
        groups = (self.numeric, self.categorical, self.passthrough)
        return FeatureSet(
            *(tuple(c for c in group if c not in excluded) for group in groups)
        )


@dataclass(frozen=True)
class IntegerRange:
    """A uniform integer range from ``low`` to ``high``, inclusive."""

    low: int
    high: int

    def at(self, quantile: float) -> int:
        """Return the value at ``quantile``, a fraction between 0 and 1."""
        return min(self.high, self.low + int(quantile * (self.high - self.low + 1)))


@dataclass(frozen=True)
class LogRange:
    """A log-uniform range from ``low`` to ``high``."""

    low: float
    high: float

    def at(self, quantile: float) -> float:
        """Return the value at ``quantile``, a fraction between 0 and 1."""
        return min(self.high, self.low * math.pow(self.high / self.low, quantile))


SearchSpace = Mapping[str, IntegerRange | LogRange]

# Hyperparameter search bounds. The wide space allows trees large enough to overfit.
RESTRICTED_SPACE: SearchSpace = {
    "n_estimators": IntegerRange(50, 300),
    "max_depth": IntegerRange(3, 6),
    "learning_rate": LogRange(0.01, 0.2),
    "num_leaves": IntegerRange(20, 50),
    "min_child_samples": IntegerRange(20, 50),
}
WIDE_SPACE: SearchSpace = {
    **RESTRICTED_SPACE,
    "max_depth": IntegerRange(3, 10),
    "num_leaves": IntegerRange(20, 150),
    "min_child_samples": IntegerRange(20, 20),
}


@dataclass(frozen=True)
class ModelVersion:
    """A named model configuration. Versions and feature views are numbered independently."""

    name: str
    view: int
    features: FeatureSet
    space: SearchSpace


_FLAGS = ("is_loyal_customer", "is_personal_travel")
_WEAK_RATINGS = ("online_booking_ease", "gate_location", "food_drink")
_STRONG_RATINGS = tuple(name for name in RATINGS if name not in _WEAK_RATINGS)
_COMPACT_RATINGS = ("wifi_service", "online_boarding", "cabin_rating", "service_rating")

_BASELINE = FeatureSet(NUMERIC_FEATURES, ("class",), _FLAGS)
_REDUCED = FeatureSet(
    ("arrival_delay", *_STRONG_RATINGS), (), (*_FLAGS, "is_business_class")
)
_COMPACT = FeatureSet(
    ("arrival_delay", *_COMPACT_RATINGS), (), (*_FLAGS, "is_business_class")
)
_FINAL = FeatureSet(_COMPACT_RATINGS, (), ("is_business_class", *_FLAGS))

V1_0 = ModelVersion("v1.0", 1, _BASELINE, WIDE_SPACE)
V1_1 = ModelVersion("v1.1", 1, _BASELINE, RESTRICTED_SPACE)
V2_0 = ModelVersion("v2.0", 2, _REDUCED, RESTRICTED_SPACE)
V2_1 = ModelVersion("v2.1", 3, _COMPACT, RESTRICTED_SPACE)
V3_0 = ModelVersion("v3.0", 4, _FINAL, RESTRICTED_SPACE)
VERSIONS = {version.name: version for version in (V1_0, V1_1, V2_0, V2_1, V3_0)}


def parse_version(text: str) -> ModelVersion:
    """Look up a model version from a string such as ``3.0``, ``v3.0`` or ``V3_0``."""
    name = "v" + text.lower().removeprefix("v").replace("_", ".")
    if name not in VERSIONS:
        raise ValueError(
            f"unknown model version {text!r}; choose from {', '.join(VERSIONS)}"
        )
    return VERSIONS[name]


def accepts_version_names(job: Callable) -> Callable:
    """Decorate a job so that a string ``version`` argument is resolved with ``parse_version``."""

    @functools.wraps(job)
    def wrapper(*args, **kwargs):
        bound = inspect.signature(job).bind(*args, **kwargs)
        if isinstance(bound.arguments.get("version"), str):
            bound.arguments["version"] = parse_version(bound.arguments["version"])
        return job(*bound.args, **bound.kwargs)

    return wrapper
