import random
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

from shelfcast import cli
from shelfcast.plans import features, ingestion, leaderboard
from shelfcast.plans.exploration import exploration_report
from shelfcast.session import write_archive
from shelfcast.sources import files
from shelfcast.sources.tables import read_inputs, read_labelled, read_table
from shelfcast.workspace import (
    collect_bounded,
    materialize,
    scratch,
    get_shared_folder,
    run_concurrently,
)
from tests import made_up


def _write_without_columns(folder, name, rows, *dropped_columns):
    table = made_up.make_arrow_table(name, rows).drop_columns(list(dropped_columns))
    pq.write_table(
        table.append_column("extra", [[1] * len(rows)]), folder / f"{name}.parquet"
    )


def test_missing_column_fails(spark, tmp_path):
    _write_without_columns(
        tmp_path, "train_rows", made_up.make_edge_case_labelled(), "x3", "y"
    )
    with pytest.raises(ValueError, match="missing columns .*: x3, y"):
        read_labelled(spark, tmp_path)


@pytest.mark.parametrize("label", [None, made_up.NAN])
def test_missing_label_fails_before_anything_is_written(spark, tmp_path, label):
    train = [{"row_id": 1, "y": 5.0}, {"row_id": 2, "y": label}]
    data_dir = made_up.write_tables(tmp_path, train_rows=train, test_rows=[])
    with pytest.raises(Exception, match="missing label"):
        exploration_report(spark, data_dir, tmp_path / "results")
    assert not (tmp_path / "results").exists()


def test_pooling_accepts_missing_and_extra_columns(spark, tmp_path):
    made_up.write_tables(tmp_path, train_rows=[{"row_id": 1, "x2": 2.0, "y": 5.0}])
    _write_without_columns(
        tmp_path, "test_rows", [{"row_id": 1, "x1": "FD1", "x2": 3.0}], "x2", "x9"
    )
    pooled_df = features.pooled_rows(spark, tmp_path)
    assert "extra" not in pooled_df.columns
    assert sorted(pooled_df.select("split", "x1", "x2").collect()) == [
        ("test", "FD1", None),
        ("train", None, 2.0),
    ]


def test_ingestion_rerun_quarantines_each_line_once(spark, odd_tables, tmp_path):
    for _ in range(2):
        n_accepted = ingestion.ingest_labelled_csv(spark, odd_tables, tmp_path).count()
    quarantined = pq.read_table(tmp_path / "quarantine" / "train").to_pylist()

    lines = {
        (file_id, line_no): text
        for file_id, line_no, kind, text in made_up.make_edge_case_lines()
        if kind == "train" and line_no and text
    }
    assert n_accepted + len(quarantined) == len(lines)
    assert all(
        lines[row["file_id"], row["line_no"]] == row["text"] for row in quarantined
    )
    assert {row["reason"] for row in quarantined} == {
        "malformed",
        "bad_number",
        "no_label",
    }


def _generate_csv_fuzz_text(
    rng: random.Random, length_limit: int, also: str = ""
) -> str:
    """Generate random text from characters that CSV parsers treat specially."""
    characters = '"",,\\ \t\r\n#a1\x1a\ufeff\ufffe\uffff' + also
    return "".join(rng.choices(characters, k=rng.randrange(length_limit)))


def test_csv_fields_round_trip_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        [_generate_csv_fuzz_text(rng, 6, also="\0") for _ in range(3)]
        for _ in range(3000)
    ]

    def encode_field(text: str) -> str:
        unquoted = not {",", '"'} & set(text) and rng.random() < 0.7
        return text if unquoted else '"' + text.replace('"', '""') + '"'

    lines = [
        (1, line_no, "test", "{},1,{},2,,3,,4,,,{}".format(*map(encode_field, fields)))
        for line_no, fields in enumerate(texts, 1)
    ]
    data_dir = made_up.write_tables(tmp_path, csv_lines=lines)
    records_df = ingestion.ingest_unlabelled_csv(spark, data_dir)
    actual = [
        [row.x1 or "", row.x3 or "", row.x11 or ""]
        for row in sorted(records_df.collect())
    ]
    assert actual == texts


def test_csv_import_preserves_row_order_across_partitions(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    header = "X1,X2,X3,X4,X5,X6,X7,X8,X9,X10,X11"
    (tmp_path / "labelled").mkdir()
    for name, row_ids in [("b.csv", range(400, 410)), ("a.csv", range(400))]:
        records = "".join(
            f'FD{n},NA,reg,0,"a,b",1,S,1999,,T,K,{n}\r\n' for n in row_ids
        )
        (tmp_path / "labelled" / name).write_text(f"\ufeff{header},Y\r\n{records}")
    (tmp_path / "test.csv").write_text(
        f"{header}\nFD0{',' * 10}\nnot a record\nFD1{',' * 10}\n"
    )
    paths = [str(tmp_path / name) for name in ("labelled", "test.csv", "data")]

    assert ingestion.import_csv_files(spark, *paths).count() == 412

    train, test = read_inputs(spark, paths[2])
    assert all(row.row_id == row.y and row.x5 == "a,b" for row in train.collect())
    assert sorted(test.select("row_id", "x1").collect()) == [(0, "FD0"), (2, "FD1")]


def test_csv_import_matches_columns_by_name_and_is_idempotent(spark, tmp_path, capsys):
    reversed_header = ",".join(f'"X{number}"' for number in range(11, 0, -1))
    record = 'K,T,,1999,S,2.5,"a ""b""",0,reg,NA,FD1'
    contents = {
        "train/a.csv": f"{reversed_header},y\n{record},7\n",
        "train/b.csv": "",
        "train/c.csv": f" \t\r,Y,{reversed_header},X1\r\rz,7,{record},other\rz,,{record},other",
        "test/a.csv": f'{reversed_header}\n{record},extra\n"{record}\n{record}',
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    path_args = [f"--{name}={tmp_path / name}" for name in ("train", "test", "data")]

    for _ in range(2):
        cli.main(["import-csv", *path_args])

    expected_values = ("FD1", None, "reg", 0.0, 'a "b"', 2.5, "S", 1999, None, "T", "K")
    train, test = read_inputs(spark, tmp_path / "data")
    assert train.collect() == [(1, *expected_values, 7.0)] and test.collect() == [
        (2, *expected_values)
    ]
    quarantined = pq.read_table(tmp_path / "data" / "quarantine" / "train").sort_by(
        "row_id"
    )
    assert quarantined.select(["file_position", "text", "reason"]).to_pydict() == {
        "file_position": [0, 1],
        "text": [f"{record},7", f"z,,{record},other"],
        "reason": ["bad_header", "no_label"],
    }
    assert "malformed" in capsys.readouterr().out


def test_csv_import_does_not_overwrite_tables_from_other_sources(spark, odd_tables):
    with pytest.raises(FileExistsError):
        ingestion.import_csv_files(spark, "train.csv", "test.csv", odd_tables)


def test_markdown_table_omits_missing_columns(spark, tmp_path):
    _write_without_columns(
        tmp_path, "model_board", made_up.make_edge_case_leaderboard()[:3], "oof_rmse"
    )
    leaderboard.leaderboard_view(spark, tmp_path, tmp_path)
    assert (tmp_path / "leaderboard.md").read_text().splitlines() == [
        "| model | oof_mae | fit_seconds |",
        "| --- | --- | --- |",
        "| Whole | 0.5 |  |",
        "| whole | 0.5 | 1.5 |",
        r"|  spaced \| name  |  |  |",
    ]


def test_scratch_removes_its_own_tables_only(spark):
    outer_df = materialize(spark.range(3))
    with scratch(spark):
        (scratch_file,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()[0]
        )
        assert files.qualify_path(spark, scratch_file).startswith(
            files.qualify_path(spark, get_shared_folder(spark))
        )
    assert not files.exists(spark, scratch_file)
    assert outer_df.count() == 3


def test_bounded_collect_fails_rather_than_truncates(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_package_can_be_imported_from_its_archive(spark, tmp_path):
    archive = write_archive(spark).removeprefix("file:")
    code = (
        f"import sys; sys.path.insert(0, {archive!r}); import shelfcast.models.ensemble"
    )
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, check=True)
