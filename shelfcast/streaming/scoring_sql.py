"""DuckDB SQL for the expected output of the feature stream after all requests are processed."""

from shelfcast.plans.features_sql import FEATURE_SELECT_LIST, transform_features
from shelfcast.plans.tables_sql import SCORING_REQUESTS, with_derived_features

STREAM_ENGINEERED_FEATURES = f"SELECT request_id, {FEATURE_SELECT_LIST} FROM {transform_features(with_derived_features(SCORING_REQUESTS))}"
