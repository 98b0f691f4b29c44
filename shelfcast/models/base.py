"""Base interfaces for fitted models and learners."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Literal, Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from shelfcast.features.preprocessor import Preprocessor, TrainingSet
from shelfcast.functions.shrinkage import Smoothing
from shelfcast.sources import files
from shelfcast.workspace import run_concurrently

MANIFEST = "model.json"

# Input a learner requires: Gram matrices, those plus blocks for reweighting, or materialized rows.
InputFormat = Literal["sums", "blocks", "rows"]


@dataclass(frozen=True)
class Model(ABC):
    """A regressor and its preprocessor, fitted once per scope of a training set."""

    kind: ClassVar[str]
    preprocessor: Preprocessor

    @property
    @abstractmethod
    def smoothing(self) -> Smoothing:
        """The target-encoding smoothing that input rows must be prepared with."""

    @abstractmethod
    def predict(self, prepared_df: DataFrame) -> DataFrame:
        """Return ``row_id``, ``fold``, ``y`` and ``prediction``, using each row's ``scope`` fit."""

    @abstractmethod
    def store_parameters(self, spark: SparkSession, model_dir: str) -> dict:
        """Write the large parameters of the fit on all labelled rows and return the rest."""

    @classmethod
    @abstractmethod
    def restore(
        cls,
        spark: SparkSession,
        model_dir: str,
        preprocessor: Preprocessor,
        parameters: dict,
    ) -> Self:
        """Load a model from the parameters written and returned by ``store_parameters``."""

    def score(self, df: DataFrame) -> DataFrame:
        """Score raw unlabelled rows with the model fitted on all labelled rows."""
        prepared_df = self.preprocessor.prepare_unlabelled(df, self.smoothing)
        return self.predict(prepared_df).select("row_id", "prediction")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the scoring artifacts. The manifest stays empty until all other writes finish."""
        files.write_text(spark, f"{model_dir}/{MANIFEST}", "")
        parameters, _ = run_concurrently(
            spark,
            lambda: self.store_parameters(spark, model_dir),
            lambda: self.preprocessor.save(spark, model_dir),
        )
        files.write_json(
            spark, f"{model_dir}/{MANIFEST}", {"kind": self.kind, **parameters}
        )


class Learner(Protocol):
    """A configured estimator. Its input format is rows unless it declares another in ``reads``."""

    smoothing: Smoothing

    def fit(self, training: TrainingSet) -> Model: ...
