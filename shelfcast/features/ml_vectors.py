"""Convert the linear design matrix to sparse MLlib feature vectors."""

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod

from shelfcast.features.design import DENSE_FEATURES
from shelfcast.features.levels import level_codes
from shelfcast.features.preprocessor import Preprocessor
from shelfcast.features.rows import CATEGORICAL_FEATURES
from shelfcast.operators.layout import break_codegen_stage


def with_linear_vector(
    design_df: DataFrame, preprocessor: Preprocessor, scope: int
) -> DataFrame:
    """Add a ``features`` vector to one scope's rows: ``DENSE_FEATURES``, then one-hot indicators."""
    column_specs = zip(
        CATEGORICAL_FEATURES,
        level_codes(preprocessor.levels),
        preprocessor.level_sizes(scope),
    )
    codes = {}
    for column, code, cardinality in column_specs:
        if cardinality:
            # Unseen levels map to an extra final category, which the encoder drops (dropLast).
            metadata = {"ml_attr": {"type": "nominal", "num_vals": cardinality + 1}}
            codes[column] = pmod(code, cardinality + 1).alias(column, metadata=metadata)
    indexed_df = break_codegen_stage(design_df).select("*", *codes.values())
    indicator_columns = [f"{column}_indicators" for column in codes]
    encoder = OneHotEncoder(inputCols=list(codes), outputCols=indicator_columns).fit(
        indexed_df
    )
    assembler = VectorAssembler(
        inputCols=[*DENSE_FEATURES, *indicator_columns], outputCol="features"
    )
    return assembler.transform(encoder.transform(indexed_df))
