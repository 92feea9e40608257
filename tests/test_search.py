"""Tests for cross-validation and hyperparameter search."""

import math

import numpy as np
import pytest
from paxlens.versions import IntegerRange, LogRange


def test_range_bounds_are_inclusive():
    assert [IntegerRange(3, 6).at(u) for u in (0, 0.24, 0.25, 0.99, 1)] == [
        3,
        3,
        4,
        6,
        6,
    ]
    assert [LogRange(0.01, 1).at(u) for u in (0, 0.5, 1)] == pytest.approx(
        [0.01, 0.1, 1]
    )
