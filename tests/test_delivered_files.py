"""Import of delivered result files and CSV datasets, with missing and non-finite values kept apart."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import types as T

from sweepforge.sources import ingest
from sweepforge.sources.tables import RUN_RECORDS


def record(run_id, finished, metric, history):
    empty = dict.fromkeys(RUN_RECORDS.names)
    return empty | {"run_id": run_id, "optimizer": " SGD", "test_metric": metric, "train_loss_history": history, "finished_at": f"2026-03-01 10:00:{finished}"}


ROWS = [record(1, "00.000001", 0.5, [1.0]), record(1, "00.000002", math.nan, [math.nan, None, -math.inf]), record(1, "00.000002", math.nan, [math.nan, None, -math.inf]),
        record(2, "05.000000", None, None), record(2, "05.000000", 0.25, []), record(3, "01.500000", math.inf, [math.inf])]


def test_result_files_keep_current_record(spark, tmp_path):
    found = []
    for name, files in (("one", [ROWS]), ("many", [[r] for r in reversed(ROWS)]), ("mixed", [ROWS[1::2], [], ROWS[::2]])):
        folder = tmp_path / name
        folder.mkdir()
        for i, rows in enumerate(files):
            (folder / f"{i}.json").write_text(json.dumps(rows, indent=4 if i % 2 else None))
        table = ingest.import_result_files(spark, str(folder), str(tmp_path / f"{name}-out"))
        assert table.schema == RUN_RECORDS
        found.append(sorted(map(repr, table.collect())))
        rows = {r.run_id: r for r in table.collect()}
    assert found[0] == found[1] == found[2] and len(rows) == 3
    assert math.isnan(rows[1].test_metric) and math.isnan(rows[1].train_loss_history[0]) and rows[1].train_loss_history[1:] == [None, -math.inf]
    assert rows[2].test_metric == 0.25 and rows[2].train_loss_history == [] and rows[3].test_metric == math.inf
    assert rows[1].finished_at.microsecond == 2 and rows[1].optimizer == " SGD"


def test_wrong_types_fail_the_import(spark, tmp_path):
    (tmp_path / "bad.json").write_text(json.dumps([record("no number", "00.000001", 1.0, None)]))
    with pytest.raises(Exception, match="no number|MALFORMED|Malformed"):
        ingest.read_result_files(spark, str(tmp_path)).collect()


def test_dataset_keeps_complete_and_replaces_half_written(spark, tmp_path):
    nan = math.nan
    features = spark.createDataFrame([(1, 0.1, 2), (1, 0.1, 2), (2, None, 3), (3, nan, None)], "id long, X1 double, X2 int")
    targets = spark.createDataFrame([(1, 5.5), (3, nan), (4, 1e-300), (4, 1e-300)], "id long, Y1 double")
    schema = T.StructType.fromDDL("id long, area double, side int, load double")
    path = str(tmp_path / "dataset")
    want = ["Row(id=1, area=0.1, side=2, load=5.5)", "Row(id=2, area=None, side=3, load=None)", "Row(id=3, area=nan, side=None, load=nan)", "Row(id=4, area=None, side=None, load=1e-300)"]
    (tmp_path / "dataset").mkdir()
    (tmp_path / "dataset" / "part-00000-left-behind.csv").write_text("id,area,side,load\n9,9.0,9,9.0\n")  # a stopped write leaves no success mark
    assert sorted(map(repr, ingest.assemble_dataset(features, targets, "id", schema, path).collect())) == want
    assert sorted(map(repr, ingest.assemble_dataset(features.limit(0), targets, "id", schema, path).collect())) == want
    with pytest.raises(ValueError, match="3 names for 2 columns"):
        ingest.assemble_dataset(features, targets.select("id"), "id", schema, path)
