import os
import tempfile

import pytest

from sessionlens.schemas import ATTEMPT_SCHEMA
from sessionlens.sources.ingest import ingest_job, read_raw, type_rows
from sessionlens.sources.tables import read_table, table_path


def test_parquet_rows_are_kept_whole(spark, odd):
    table, quarantine = type_rows(read_raw(spark, table_path(odd, "exercise_results")))
    assert table.schema == ATTEMPT_SCHEMA
    raw = read_table(spark, odd, "exercise_results")
    assert table.exceptAll(raw).count() == 0 and raw.exceptAll(table).count() == 0
    assert quarantine.count() == 0


def test_csv_bad_values_go_to_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    path = os.path.join(folder, "a.csv")
    with open(path, "w") as fh:
        fh.write("session_group,patient_age,exercise_name,extra\n")
        fh.write("S1,30, squat ,x\n")
        fh.write("S2,thirty,lunge,y\n")
        fh.write("S3,,,z\n")
    table, quarantine = type_rows(read_raw(spark, path, "csv"))
    rows = {r.session_group: r for r in table.collect()}
    assert set(rows) == {"S1", "S3"}
    assert rows["S1"].patient_age == 30 and rows["S1"].exercise_name == " squat " and rows["S1"].recorded_at is None
    q = quarantine.collect()
    assert len(q) == 1 and q[0].session_group == "S2" and "patient_age" in q[0].reason


def test_broken_lines_go_to_quarantine(spark):
    # The lines are broken on purpose.
    folder = tempfile.mkdtemp(prefix="raw-")
    files = {
        "csv": "session_group,patient_age,exercise_name\nS1,30,squat\nS2,31\nS3,32,lunge,more\n",
        "json": '{"session_group": "S1", "patient_age": 30, "exercise_name": "squat"}\n{"session_group": "S2", "patient_a\n',
    }
    for fmt, text in files.items():
        path, table, quarantine = (os.path.join(folder, f"{name}.{fmt}") for name in ("raw", "table", "quarantine"))
        with open(path, "w") as fh:
            fh.write(text)
        ingest_job(spark, path, table, quarantine, fmt)
        rows = spark.read.parquet(table).collect()
        assert [(r.session_group, r.patient_age, r.exercise_name) for r in rows] == [("S1", 30, "squat")]
        broken = spark.read.parquet(quarantine).collect()
        assert len(broken) == text.count("\n") - (2 if fmt == "csv" else 1)
        assert all("whole line" in r.reason for r in broken)


def test_csv_files_with_another_column_order_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    for name, text in {"a": "session_group,exercise_name\nS1,squat\n", "b": "exercise_name,session_group\nsquat,S2\n"}.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
            fh.write(text)
    with pytest.raises(Exception, match="header"):
        read_raw(spark, folder, "csv").collect()
