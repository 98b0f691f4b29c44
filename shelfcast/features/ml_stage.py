"""All preprocessing as a single ``pyspark.ml`` pipeline stage for use with any MLlib regressor."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.features.design import (
    DENSE_FEATURES,
    LinearDesign,
    Scaler,
    with_tree_features,
)
from shelfcast.features.ml_vectors import with_linear_vector
from shelfcast.features.preprocessor import Preprocessor, TrainingSet
from shelfcast.features.rows import with_derived_columns
from shelfcast.functions.folds import FULL
from shelfcast.functions.shrinkage import AUTO
from shelfcast.settings import LINEAR_SMOOTHING
from shelfcast.sources.schemas import RAW_FEATURES


class _HasCrossFit(Params):
    crossFit = Param(
        Params._dummy(),
        "crossFit",
        "encode a row that has a label without the labels of its inner fold",
        TypeConverters.toBoolean,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(crossFit=True)


class DesignEncoder(Estimator, _HasCrossFit):
    """Fits preprocessing on labelled rows. ``pool_with`` adds unlabelled rows to pooled statistics."""

    forTrees = Param(
        Params._dummy(),
        "forTrees",
        "the tree design, not the linear",
        TypeConverters.toBoolean,
    )
    smoothing = Param(
        Params._dummy(),
        "smoothing",
        "the linear design's target smoothing",
        TypeConverters.toFloat,
    )

    def __init__(self, pool_with: DataFrame | None = None, **params):
        super().__init__()
        self.pool_with = pool_with
        self._setDefault(forTrees=False, smoothing=LINEAR_SMOOTHING)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> DesignEncoderModel:
        for_trees = self.getOrDefault(self.forTrees)
        smoothing = AUTO if for_trees else self.getOrDefault(self.smoothing)
        training_set = TrainingSet.plan(dataset, self.pool_with, [smoothing])
        linear = None if for_trees else LinearDesign.fit(training_set.rows, smoothing)
        return DesignEncoderModel(
            training_set.preprocessor, linear, self.getOrDefault(self.crossFit)
        )


class DesignEncoderModel(Model, _HasCrossFit, MLReadable, MLWritable):
    """Appends a ``features`` vector column to raw rows.

    With ``crossFit``, every row with a non-null ``y`` gets cross-fitted target encodings, which
    prevents target leakage regardless of which DataFrame contains the training rows. Unlabelled
    rows, and all rows when ``crossFit`` is disabled, are encoded using all training labels.
    """

    def __init__(
        self, preprocessor: Preprocessor, linear: LinearDesign | None, cross_fit: bool
    ):
        super().__init__()
        self.preprocessor = preprocessor
        self.linear = linear
        self._set(crossFit=cross_fit)

    def _prepare(self, dataset: DataFrame) -> DataFrame:
        cross_fit = self.getOrDefault(self.crossFit) and "y" in map(
            str.lower, dataset.columns
        )
        input_df = dataset.selectExpr(
            "struct(*) AS given",
            "'' AS split",
            "row_id",
            *RAW_FEATURES,
            "double(NULL) AS y",
            f"IF({'y IS NOT NULL' if cross_fit else 'false'}, 0, NULL) AS fold",
        )
        smoothing = self.linear.smoothing if self.linear else AUTO
        return self.preprocessor.prepare(
            with_derived_columns(input_df), [smoothing], keep=["given"]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if "features" in dataset.columns:
            raise ValueError("the rows already have a column named features")
        prepared_df = self._prepare(dataset)
        if self.linear:
            vectors_df = with_linear_vector(
                self.linear.apply(prepared_df), self.preprocessor, FULL
            )
        else:
            arrays_df = with_tree_features(prepared_df, self.preprocessor)
            vectors_df = arrays_df.withColumn(
                "features", array_to_vector(col("features"))
            )
        return vectors_df.select("given.*", "features")

    def write(self) -> MLWriter:
        return _DesignEncoderModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _DesignEncoderModelReader()


class _DesignEncoderModelWriter(MLWriter):
    def __init__(self, stage: DesignEncoderModel):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        linear = self.stage.linear
        extra_metadata = {
            "linear": linear and [linear.smoothing, linear.scaler.moments]
        }
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, extra_metadata
        )
        self.stage.preprocessor.save(self.sparkSession, path)


class _DesignEncoderModelReader(MLReader):
    def load(self, path: str) -> DesignEncoderModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        linear_metadata = metadata["linear"]
        preprocessor = Preprocessor.load(self.sparkSession, path)
        linear = linear_metadata and LinearDesign(
            linear_metadata[0], Scaler(DENSE_FEATURES, linear_metadata[1])
        )
        return DesignEncoderModel(
            preprocessor, linear, metadata["paramMap"]["crossFit"]
        )
