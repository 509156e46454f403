"""Feature engineering and persistence helpers shared by the trip models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall import files


@dataclass(frozen=True)
class SavedModel:
    """A Spark ML model with its settings and a lookup table of learned per-location or per-route values."""

    model: Model
    table: DataFrame
    settings: dict = field(default_factory=dict)

    def save(self, path: str) -> None:
        """Write to a new directory. An existing model is never overwritten, so scoring jobs can keep using it."""
        self.model.save(files.join(path, "model"))
        self.table.write.parquet(files.join(path, "table"))
        files.write_json(
            self.table.sparkSession, files.join(path, "settings.json"), self.settings
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, model_class: type) -> SavedModel:
        settings = files.read_json(spark, files.join(path, "settings.json"))
        if settings is None:
            raise FileNotFoundError(f"no complete model has been saved at {path}")
        model = model_class.load(files.join(path, "model"))
        return cls(model, spark.read.parquet(files.join(path, "table")), settings)


def feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))


def daily_fourier_terms(hour: Column, n_harmonics: int) -> list[Column]:
    """Encode the hour as sine and cosine terms, so a linear model can fit daily peaks that wrap at midnight."""
    angle = hour * (2 * math.pi / 24)
    return [
        trig_fn(angle * harmonic)
        for harmonic in range(1, n_harmonics + 1)
        for trig_fn in (F.sin, F.cos)
    ]


def is_weekend(timestamp: Column) -> Column:
    return F.weekday(timestamp) >= 5


def require_examples(examples: DataFrame) -> None:
    if examples.isEmpty():
        raise ValueError("there are no usable trips before the cutoff to learn from")
