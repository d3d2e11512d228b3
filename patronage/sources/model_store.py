"""Storage for trained value models, with one directory per cutoff date."""

import uuid
from collections.abc import Mapping
from dataclasses import asdict
from datetime import date

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from patronage.models.boosting import ValueModel
from patronage.settings import Boosting
from patronage.sources import files


class ModelStore:
    """Models stored under ``<base_dir>/models``, each with JSON metadata: cutoff, metrics, features and settings."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.path = f"{base_dir}/models"

    def save(
        self, model: ValueModel, metrics: Mapping[str, object] | None = None
    ) -> None:
        """Save a model as the current version for its cutoff date.

        The trees are written to a new directory and the metadata referencing them is written last,
        so an interrupted save leaves the previous model intact.
        """
        trees_dir = f"trees-{uuid.uuid4().hex}"
        model.trees.save(f"{self.path}/{model.cutoff}/{trees_dir}")
        metadata = {
            "cutoff": model.cutoff,
            "features": model.features,
            "boosting": asdict(model.boosting),
            "metrics": metrics or {},
            "trees": trees_dir,
        }
        files.write_json(
            self.spark, f"{self.path}/{model.cutoff}/metadata.json", metadata
        )

    def catalog(self) -> list[dict]:
        """Return the metadata of all stored models, oldest cutoff first."""
        entries = (
            files.read_json(self.spark, path)
            for path in files.glob_paths(self.spark, f"{self.path}/*/metadata.json")
        )
        return sorted(entries, key=lambda metadata: metadata["cutoff"])

    def cutoffs(self) -> list[date]:
        """Return the cutoff dates that have a stored model, oldest first."""
        return [date.fromisoformat(metadata["cutoff"]) for metadata in self.catalog()]

    def load(self, cutoff: date | None = None) -> ValueModel:
        """Load the model for a cutoff date, defaulting to the latest."""
        matches = [
            metadata
            for metadata in self.catalog()
            if cutoff is None or metadata["cutoff"] == str(cutoff)
        ]
        if not matches:
            raise FileNotFoundError(
                f"{self.path} has no model for {cutoff or 'any cutoff'}"
            )
        metadata = matches[-1]
        gbt_model = GBTRegressionModel.load(
            f"{self.path}/{metadata['cutoff']}/{metadata['trees']}"
        )
        boosting = Boosting(
            **metadata.get("boosting", {"trees": gbt_model.getNumTrees})
        )
        return ValueModel(
            gbt_model,
            tuple(metadata["features"]),
            date.fromisoformat(metadata["cutoff"]),
            boosting,
        )
