"""Small test tables. All rows, ids, model names and malformed CSV lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast import settings
from shelfcast.sources.schemas import RAW_FEATURES, TABLES

NAN = math.nan

# Settings that force small tables through the large-scale code paths.
LARGE_SCALE_SETTINGS = {
    settings.BROADCAST_BYTES.key: 0,
    settings.INLINE_VALUES.key: 0,
    settings.ROWS_PER_KEY.key: 20,
    settings.SORTABLE_ROWS.key: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}


def make_arrow_table(name: str, rows: list) -> pa.Table:
    columns = TABLES[name].names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLES[name]))


def write_tables(data_dir: Path, **tables: list) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_features(rng: random.Random, with_unseen: bool) -> dict:
    """Sample features with nulls, near-duplicate spellings and a hot item key (a third of rows)."""
    unseen = ["never labelled"] if with_unseen else []
    items = [None, "", "N", "nc1", " FD1", "FD1 ", "🍬é1", *unseen]
    items += [
        f"{family}{number}" for family in settings.ITEM_FAMILIES for number in range(9)
    ]
    item = "FDHOT" if rng.random() < 1 / 3 else rng.choice(items)
    prices = [None, NAN, 0.0, -3.0, 50.0, 50.0, *([-9.0, 999.0] if with_unseen else [])]
    return {
        "x1": item,
        "x2": (
            None
            if item == "DR1"
            else rng.choice([None, NAN, *[rng.uniform(4, 20)] * 5])
        ),
        "x3": rng.choice(
            [None, "", "Low Fat", "LF", "low fat", "LOW FAT", "Regular", "reg", " reg"]
        ),
        "x4": (
            0.0
            if item == "DR2"
            else rng.choice([None, NAN, 0.0, -0.0, *[rng.random()] * 9])
        ),
        "x5": rng.choice(
            [
                None,
                "nan",
                "a_b",
                "a",
                "é",
                "e\u0301",
                "Ｓ",
                "🍬",
                "long " * 400,
                *unseen,
            ]
        ),
        "x6": rng.choice(prices + [round(rng.uniform(20, 250), 2)] * 12),
        "x7": rng.choice(
            [None, "", "ST-1", "ST-1", "ST-1", "ST-2", "ST-10", "st-1", *unseen]
        ),
        "x8": rng.choice([None, 1985, 1999, 2009, 2013, 2020]),
        "x9": rng.choice([None, None, "", "Compact", "Medium", "Spacious", *unseen]),
        "x10": rng.choice([None, "Zone A", "zone a", "Zone B "]),
        "x11": rng.choice([None, "b_c", "c", "Kiosk", "Depot", *unseen]),
    }


def make_edge_case_labelled(n_rows: int = 300, seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    ids = [-7, -1, 2**40 + 3, 2**62 + 1, *rng.sample(range(5 * n_rows), n_rows - 4)]
    rows = []
    for row_id in ids:
        row = make_edge_case_features(rng, with_unseen=False)
        if row["x11"] == "Kiosk":
            row["x9"] = None
        price = row["x6"] if row["x6"] and row["x6"] > 0 else 30.0
        y = 3 + math.log(price) - 1.5 * (row["x11"] == "Kiosk") + rng.gauss(0, 0.2)
        rows.append(
            {"row_id": row_id, **row, "y": round(y + rng.choice([0] * 30 + [-5, 4]), 2)}
        )
    rows[0] |= dict.fromkeys(RAW_FEATURES)
    return rows + [row | {"row_id": 10**9 + i} for i, row in enumerate(rows[5:12])]


def make_edge_case_unlabelled(n_rows: int = 120, seed: int = 2) -> list[dict]:
    rng = random.Random(seed)
    rows = [make_edge_case_features(rng, with_unseen=True) for _ in range(n_rows)]
    rows += [dict.fromkeys(RAW_FEATURES), *rows[:6]]
    return [{"row_id": 3 * i, **row} for i, row in enumerate(rows)]


def make_edge_case_lines() -> list[tuple]:
    rng = random.Random(3)
    texts = [
        "FD1",
        " padded ",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        '""',
        "",
        "NA",
        '"None"',
        " NA",
    ]
    texts += [
        "#x",
        "back\\",
        '"back\\"',
        '"\\"""',
        '" "',
        "tab\t",
        '"two\nlines"',
        "cr\r",
    ]
    texts += ["é🍬", "'", '",,"']
    numbers = ["1.5", " -2 ", "+.5", "3.", "1E-3", '"4"', "", "nan", "0"] * 6
    numbers += [
        "1e999",
        "1d",
        "0x10",
        "Infinity",
        " ",
        "1 2",
        ".",
        "\t1",
        "1\n",
        '"1,5"',
        "١",
    ]
    years = ["1999", " +7 ", "-2147483648", "", "00000000000012"] * 4
    years += ["2147483648", "1999.0", "1e3"]
    malformed = [
        "",
        " ",
        'a"b' + "," * 11,
        '"cut off,1',
        '"a"b' + "," * 10,
        "," * 30,
        "x" * 200_000,
    ]
    malformed += ['"' + '""' * 50_000 + '",,,,,,,,,,,7', "," * 10, "," * 11]
    lines = []
    for file_id, kind in [
        (9, "train"),
        (2**33, "test"),
        (4, "test"),
        (-1, "train"),
        (5, "Train"),
    ]:
        header = ",".join(RAW_FEATURES).upper() + ("" if kind == "test" else ",Y")
        choices = [
            texts,
            numbers,
            texts,
            numbers,
            texts,
            numbers,
            texts,
            years,
            texts,
            texts,
            texts,
        ]
        choices += [] if kind == "test" else [numbers]
        records = [",".join(map(rng.choice, choices)) for _ in range(150)]
        file_lines = [header, *records, header, *malformed, *records[:3]]
        lines += [
            (file_id, line_no, kind, text) for line_no, text in enumerate(file_lines)
        ]
    rng.shuffle(lines)
    return [*lines, (77, 0, "train", "only a header")]


def make_edge_case_requests() -> list[dict]:
    rng = random.Random(4)
    hour = timedelta(hours=1)
    delays = [timedelta(0), hour, hour + timedelta(microseconds=1), timedelta(days=40)]
    requests = []
    for request_id in range(2**32, 2**32 + 90):
        observed_at = datetime(2024, 3, 9, 23, 59, 59, 999999) + timedelta(
            hours=rng.randrange(60)
        )
        timestamps = {
            "observed_at": rng.choice([None, observed_at, observed_at, observed_at]),
            "received_at": observed_at + rng.choice(delays),
        }
        requests.append(
            {
                "request_id": request_id,
                **timestamps,
                **make_edge_case_features(rng, with_unseen=True),
            }
        )
    return requests + requests[:20] + requests[:5]


def make_edge_case_predictions(rows: list[dict], seed: int) -> list[tuple]:
    rng = random.Random(seed)
    predictions = [
        (row["row_id"], row.get("y", 7.0) + rng.gauss(0, 1.5)) for row in rows
    ]
    return [
        *[(row_id, "whole", value) for row_id, value in predictions],
        *[
            (row_id, "Whole", rng.choice([None, NAN, p / 2, 12.0]))
            for row_id, p in predictions[9:]
        ],
        *[(row_id, "flat/../it's", 7.1) for row_id, _ in predictions[:40]],
        (predictions[-1][0], "é single", 5.0),
        (predictions[0][0], "empty", NAN),
        (-12345, "stray", 6.0),
        (-12345, "Whole", 6.0),
    ]


def make_edge_case_leaderboard() -> list[tuple]:
    return [
        ("whole", 0.5, 0.7, 1.5, '{"a": "x,y"}'),
        ("Whole", 0.5, NAN, None, ""),
        (" spaced | name ", NAN, 0.1, NAN, " two\nlines \\ "),
        ("#rf", None, None, 1e-7, None),
        ("rf", 0.1 + 0.7, 1e21, 0.0, 'NA "quoted"\r\n'),
    ]


def make_edge_case_reports() -> list[tuple]:
    models = ["lasso_te200", "quantile_mae", "rf", "gbt_leafwise", "gbt_depthwise"]
    misspelled = ["RF", *models[:2], *models[3:]]
    runs = {1: ["gone"], 2: models, 3: models, 4: [*models, "extra"], 5: misspelled}
    reports = [
        (run, name, run / 10, NAN, None, "{}") for run in runs for name in runs[run]
    ]
    return [(9, "rf", None, 0.3, 2.0, None), *reports[::-1], *reports[4:9]]


def odd_tables() -> dict[str, list]:
    train = make_edge_case_labelled()
    test = make_edge_case_unlabelled()
    grid = [
        (1.0, 0.0),
        (1.0, 0.0),
        (0.123456789012345, -2e-05),
        (1e12, 0.0001),
        (-1.5, 100.0),
    ]
    return {
        "train_rows": train,
        "test_rows": test,
        "csv_lines": make_edge_case_lines(),
        "scoring_feed": make_edge_case_requests(),
        "oof_archive": make_edge_case_predictions(train, seed=5),
        "score_archive": make_edge_case_predictions(test, seed=6),
        "model_board": make_edge_case_leaderboard(),
        "run_reports": make_edge_case_reports(),
        "calibration_grid": [(5 - i, *params) for i, params in enumerate(grid)],
    }


def bare_tables() -> dict[str, list]:
    """Return tables whose training rows have a constant label, one fold and all-null features."""
    train = [{"row_id": 25 * i, "y": 7.25} for i in range(3)]
    return odd_tables() | {
        "train_rows": train,
        "oof_archive": [(row["row_id"], "Whole", 7.25) for row in train],
        "run_reports": make_edge_case_reports()[:3],
    }


def empty_tables() -> dict[str, list]:
    return {name: [] for name in TABLES}
