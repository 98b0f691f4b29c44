"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
UTC_TIME = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FEATURE_TYPES = {
    "x1": TEXT,  # item id
    "x2": DOUBLE,  # item weight
    "x3": TEXT,  # fat-content label
    "x4": DOUBLE,  # shelf visibility, with 0 for unknown
    "x5": TEXT,  # item type
    "x6": DOUBLE,  # list price
    "x7": TEXT,  # outlet id
    "x8": INT,  # year the outlet opened
    "x9": TEXT,  # outlet size
    "x10": TEXT,  # outlet location tier
    "x11": TEXT,  # outlet type
}
RAW_FEATURES = tuple(_FEATURE_TYPES)

_LEADERBOARD_TYPES = {
    "model": TEXT,
    "oof_mae": DOUBLE,
    "oof_rmse": DOUBLE,
    "fit_seconds": DOUBLE,
    "best_params": TEXT,
}

LABELLED = schema(row_id=LONG, **_FEATURE_TYPES, y=DOUBLE)
UNLABELLED = schema(row_id=LONG, **_FEATURE_TYPES)
LABELLED_RECORD = schema(**_FEATURE_TYPES, y=DOUBLE)
UNLABELLED_RECORD = schema(**_FEATURE_TYPES)
CSV_LINES = schema(file_id=LONG, line_no=LONG, file_kind=TEXT, line_text=TEXT)
REQUESTS = schema(
    request_id=LONG, observed_at=UTC_TIME, received_at=UTC_TIME, **_FEATURE_TYPES
)
PREDICTIONS = schema(row_id=LONG, model=TEXT, prediction=DOUBLE)
OOF_PREDICTIONS = schema(row_id=LONG, fold=INT, y=DOUBLE, prediction=DOUBLE)
FOLD_ASSIGNMENTS = schema(row_id=LONG, fold=INT)
LEADERBOARD = schema(**_LEADERBOARD_TYPES)
RUN_REPORTS = schema(run_id=LONG, **_LEADERBOARD_TYPES)
CALIBRATION_GRID = schema(candidate_id=LONG, cal_scale=DOUBLE, cal_shift=DOUBLE)

TABLES = {
    "train_rows": LABELLED,
    "test_rows": UNLABELLED,
    "csv_lines": CSV_LINES,
    "scoring_feed": REQUESTS,
    "oof_archive": PREDICTIONS,
    "score_archive": PREDICTIONS,
    "model_board": LEADERBOARD,
    "run_reports": RUN_REPORTS,
    "calibration_grid": CALIBRATION_GRID,
}
