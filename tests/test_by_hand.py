"""Check features and saved lookup tables against hand-computed values on a tiny synthetic table."""

import math

import pyarrow.parquet as pq
import pytest

from shelfcast.features.design import TREE_FEATURES
from shelfcast.plans import encoding, features
from tests import made_up

_COLUMNS = ("row_id", "x1", "x2", "x3", "x4", "x6", "x7", "x9", "x11", "y")
_TRAIN = [
    (0, "FD1", 10.0, "LF", 0.1, 10.0, "A", "Small", "Shop", 4.0),
    (5, "FD1", 14.0, "reg", 0.3, 20.0, "A", "High", "Shop", 6.0),
    (10, "NC1", 3.0, "Regular", 0.0, 30.0, "B", "Small", "Mall", 9.0),
    (15, None, None, "odd", 0.8, 50.0, "B", None, "Mall", 5.0),
]
_TEST = [
    (0, "FD1", None, "low fat", 0.5, 25.0, "A", None, "Shop"),
    (1, "NC1", None, None, 0.0, 35.5, "C", None, "Kiosk"),
    (2, "DR9", None, "LOW FAT", None, 99.0, None, None, None),
    (3, None, 1.0, None, 0.2, None, "B", "Tiny", "Mall"),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    train, test = (
        [dict(zip(_COLUMNS, row)) for row in rows] for rows in (_TRAIN, _TEST)
    )
    return made_up.write_tables(
        tmp_path_factory.mktemp("tiny"), train_rows=train, test_rows=test
    )


def _collect_columns(df) -> dict[str, list]:
    return df.toArrow().sort_by("row_id").to_pydict()


def _read_saved_rows(path, *columns: str) -> list[tuple]:
    return list(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


def test_engineered_features_on_test_split(spark, tables):
    actual = _collect_columns(
        features.engineered_features(spark, tables).filter("split = 'test'")
    )

    assert actual["x3"] == ["Low Fat", "Non-Edible", "LOW FAT", None]
    # High and Small tie for the mode within Shop; the global mode is Small.
    assert actual["x9"] == ["High", "Small", "Small", "Tiny"]
    # The price bin edges are 10, 17.5, 25, 35 and 50.
    assert actual["x6_bin"] == ["Q2", "Q4", "Q1", "Q1"]
    assert actual["x5_x11"] == ["nan_Shop", "nan_Kiosk", "nan_nan", "nan_Mall"]
    assert actual["x2"] == [12, 3, 9, 1]
    assert actual["x1_count"] == [3, 2, 1, 0] and actual["x1_x7_count"] == [3, 1, 0, 0]
    assert actual["x4"] == pytest.approx([0.5, 0.4, 0.4, 0.2])
    assert actual["x4_ratio"] == pytest.approx([0.5 / 0.2, 1, 1, 0.2 / 0.6])
    assert actual["x4_dev_x1"] == pytest.approx(
        [0.5 - 0.3, 0.4 - 0.38, 0.4 - 0.38, 0.2 - 0.38]
    )
    assert actual["log_x6"][0] == pytest.approx(math.log(26))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (encoding.target_encode_smoothed, [1210 / 202, 1209 / 201, 6, 1205 / 201]),
        # Label variance is 3.5 overall and 1 for FD1. A level seen once gets no shrinkage.
        (encoding.target_encode_auto, [(7 * 5 + 6) / 8, 9, 6, 5]),
    ],
    ids=["smoothed", "auto"],
)
def test_target_encodings_are_applied_and_saved(spark, tables, tmp_path, job, expected):
    assert _collect_columns(job(spark, tables, tmp_path))["x1_enc"] == pytest.approx(
        expected
    )

    (output_dir,) = tmp_path.iterdir()
    saved = _read_saved_rows(output_dir, "encoded_key", "level", "encoding")
    by_item = {level: value for key, level, value in saved if key == "x1"}
    assert by_item == pytest.approx(
        {"FD1": expected[0], "NC1": expected[1], None: expected[3]}
    )


def test_crossfit_encoding_excludes_own_label(spark, tables):
    actual = _collect_columns(encoding.crossfit_encode_smoothed(spark, tables))[
        "x1_enc"
    ]
    assert actual == pytest.approx(
        [(6 + 200 * 20 / 3) / 201, (4 + 200 * 6) / 201, 5, 19 / 3]
    )


def test_level_tables_and_feature_names_are_saved(spark, tables, tmp_path):
    levels = {
        "x1_prefix": ["FD", "NC"],
        "x3": ["Low Fat", "Non-Edible", "Regular", "odd"],
        "x6_bin": ["Q1", "Q2", "Q3", "Q4"],
        "x7": ["A", "B"],
        "x9": ["High", "Small"],
        "x11": ["Mall", "Shop"],
    }
    codes = [
        (name, level, i)
        for name, values in levels.items()
        for i, level in enumerate(values)
    ]

    encoded_df = encoding.ordinal_encode(spark, tables, tmp_path).filter(
        "split = 'test'"
    )
    encoding.one_hot_encode(spark, tables, tmp_path)
    encoding.linear_design_matrix(spark, tables, tmp_path)
    encoding.tree_design_matrix(spark, tables, tmp_path)

    assert _collect_columns(encoded_df)["x9"] == [0, 1, 1, -1]
    assert set(
        _read_saved_rows(tmp_path / "level_codes", "column", "level", "code")
    ) == set(codes)
    assert sorted(
        _read_saved_rows(tmp_path / "level_positions", "position", "column", "level")
    ) == [(position, name, level) for position, (name, level, _) in enumerate(codes)]
    indicators = [f"{name}={level}" for name, level, _ in codes]
    linear_features = [*TREE_FEATURES[:10], *indicators, "x1_enc", "x5_x11_enc"]
    for design, names in {"linear": linear_features, "tree": TREE_FEATURES}.items():
        saved = _read_saved_rows(
            tmp_path / f"{design}_feature_names", "position", "feature"
        )
        assert sorted(saved) == list(enumerate(names))
