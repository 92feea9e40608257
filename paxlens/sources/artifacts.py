"""Model artifacts shared by the hyperparameter search, training and evaluation jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from paxlens.models.classifier import Classifier
from paxlens.models.growth import BoostingParams
from paxlens.sources import files
from paxlens.versions import ModelVersion

PARAMS_FILE = "best_params.json"
SEARCH_FILE = "search.json"
MODEL_FILE = "model.json"
METRICS_FILE = "metrics.json"

_PRODUCER_JOBS = {
    PARAMS_FILE: "optimize_hyperparams",
    MODEL_FILE: "train_model",
    METRICS_FILE: "evaluate_trained_model",
}


class ModelStore:
    """Store a version's parameters, model and metrics as JSON files in a per-version directory.

    Writes are atomic, so an interrupted job never leaves a partial file. Each stage also
    records its ``inputs`` so that a restart can detect stale output.
    """

    def __init__(self, spark: SparkSession, models_dir: str, version: ModelVersion):
        self.spark, self.version = spark, version
        self.folder = f"{models_dir}/{version.name}"

    def save_params(self, params: BoostingParams) -> None:
        files.write_json(self.spark, f"{self.folder}/{PARAMS_FILE}", asdict(params))

    def record_search(self, inputs: Mapping[str, Any] | None) -> None:
        """Record the search inputs; None marks the parameters stale while they are replaced."""
        files.write_json(self.spark, f"{self.folder}/{SEARCH_FILE}", {"inputs": inputs})

    def load_params(self) -> BoostingParams:
        return BoostingParams(**self._load(PARAMS_FILE))

    def save_model(self, classifier: Classifier, inputs: str | None = None) -> None:
        content = classifier.to_dict()
        content |= {"fingerprint": files.digest(content), "inputs": inputs}
        files.write_json(
            self.spark, f"{self.folder}/{MODEL_FILE}", content, indent=None
        )

    def load_model(self) -> Classifier:
        return Classifier.from_dict(self._load(MODEL_FILE))

    def model_fingerprint(self) -> str:
        """Return the content hash of the saved model."""
        return self._load(MODEL_FILE)["fingerprint"]

    def save_metrics(
        self, metrics: Mapping[str, Any], model: str, inputs: str | None = None
    ) -> None:
        """Save ``metrics`` along with the identifier of the evaluated ``model``."""
        content = {
            "model_version": self.version.name,
            "model": model,
            "inputs": inputs,
            **metrics,
        }
        files.write_json(self.spark, f"{self.folder}/{METRICS_FILE}", content)

    def load_metrics(self) -> dict[str, Any]:
        return self._load(METRICS_FILE)

    def has_current_params(self, inputs: Mapping[str, Any]) -> bool:
        """Check for saved parameters that were tuned with ``inputs`` or set manually."""
        search_inputs = self._peek(SEARCH_FILE).get("inputs", inputs)
        return bool(self._peek(PARAMS_FILE)) and search_inputs == inputs

    def has_current_model(self, inputs: str) -> bool:
        """Check for a saved model that was trained on ``inputs`` with the saved parameters."""
        model = self._peek(MODEL_FILE)
        return model.get("inputs") == inputs and model["params"] == asdict(
            self.load_params()
        )

    def has_current_metrics(self, inputs: str) -> bool:
        """Check for saved metrics from evaluating the saved model on ``inputs``."""
        metrics = self._peek(METRICS_FILE)
        return (
            metrics.get("inputs") == inputs
            and metrics["model"] == self.model_fingerprint()
        )

    def _load(self, name: str) -> dict[str, Any]:
        try:
            return files.read_json(self.spark, f"{self.folder}/{name}")
        except FileNotFoundError as error:
            hint = f"run {_PRODUCER_JOBS[name]} for {self.version.name} first"
            raise FileNotFoundError(f"{error} is missing; {hint}") from None

    def _peek(self, name: str) -> dict[str, Any]:
        """Read a JSON file, returning ``{}`` if it is missing or truncated by another writer."""
        try:
            return files.read_json(self.spark, f"{self.folder}/{name}")
        except (FileNotFoundError, json.JSONDecodeError):
            return {}
