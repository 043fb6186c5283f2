"""File readers and lake publishing on folders built by the tests."""

from __future__ import annotations

import os

import pytest

from specmart import fs
from specmart.sinks.files import write_text_files
from specmart.sources.files import (
    normalize_nulls,
    read_csv_folder,
    read_csv_with_fallback,
    read_latest,
    read_table,
)


def write(path: str, data: bytes) -> str:
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_read_table_rejects_other_formats(spark, scratch):
    path = write(f"{scratch}/specs.json", b"{}")
    with pytest.raises(ValueError):
        read_table(spark, path)


def test_read_latest_goes_by_name(spark, scratch):
    write(f"{scratch}/v10.csv", b"brand\nten\n")
    write(f"{scratch}/v9.csv", b"brand\nnine\n")
    write(f"{scratch}/_SUCCESS", b"")
    name, df = read_latest(spark, scratch)
    assert name == "v9.csv" and df.collect()[0]["brand"] == "nine"


def test_csv_folder_keeps_files_apart(spark, scratch):
    write(f"{scratch}/a.csv", b"brand,model\nA,X\n")
    write(f"{scratch}/b.csv", b"x,y,z\n1,2,3\n")
    write(f"{scratch}/notes.txt", b"hello")
    out = read_csv_folder(spark, scratch)
    assert set(out) == {"a", "b"} and out["b"].columns == ["x", "y", "z"]
    empty = os.path.join(scratch, "empty")
    os.mkdir(empty)
    with pytest.raises(FileNotFoundError):
        read_csv_folder(spark, empty)


def test_encoding_fallback(spark, scratch):
    latin = write(f"{scratch}/l.csv", "brand\nCitroën\n".encode("latin-1"))
    utf = write(f"{scratch}/u.csv", "brand\nŠkoda\n".encode("utf-8"))
    df, enc = read_csv_with_fallback(spark, latin)
    assert enc == "ISO-8859-1" and df.collect()[0][0] == "Citroën"
    df, enc = read_csv_with_fallback(spark, utf)
    assert enc == "UTF-8" and df.collect()[0][0] == "Škoda"


def test_missing_value_tokens(spark):
    df = spark.createDataFrame([("1",), ("NA",), ("n/a",), ("",), ("Null",)], "v string")
    assert [r[0] for r in normalize_nulls(df).collect()] == ["1", None, None, None, "Null"]


def test_bad_files_are_isolated_and_profiled(spark, scratch):
    from specmart.sources.files import isolate_bad_files, profile_datasets
    good = write(f"{scratch}/good.csv", b'brand,model\nA,"X, Y"\nB\n')
    bad = write(f"{scratch}/bad.csv", b"brand,model\nA,X\nA,X,extra\n")
    datasets, status = isolate_bad_files(spark, [good, bad])
    got = {r["file_name"]: r["status"] for r in status.collect()}
    assert got == {"good.csv": "landed", "bad.csv": "failed"}
    rows = sorted(tuple(r) for r in datasets["good"].collect())
    assert rows == [("A", "X, Y"), ("B", None)]
    profile = profile_datasets(datasets, {"good": "UTF-8"}).collect()
    assert [(r["dataset"], r["row_count"], r["column_count"], r["encoding"]) for r in profile] == \
        [("good", 2, 2, "UTF-8")]


def test_many_text_files_are_written_by_several_tasks(spark, scratch):
    lines = spark.range(300).selectExpr("cast(id % 150 as string) as name", "-id as line_no", "cast(id as string) as line")
    write_text_files(lines, "name", "line_no", {str(i): f"{scratch}/out/{i}.txt" for i in range(150)})
    tracker = spark.sparkContext.statusTracker()
    job = tracker.getJobInfo(max(tracker.getJobIdsForGroup(None)))
    assert tracker.getStageInfo(max(job.stageIds)).numTasks == 2
    for i in range(150):
        with open(f"{scratch}/out/{i}.txt") as f:
            assert f.read() == f"{i + 150}\n{i}\n"


def test_paths_look_up_their_class_once():
    found = []

    class Package:
        def __getattr__(self, name):
            found.append(name)
            return self

        def __call__(self, path):
            return path

    class Session:
        class sparkContext:
            _jvm = Package()

    assert [fs._jvm_path(Session, path) for path in ("/a", "/b")] == ["/a", "/b"]
    assert found == ["org", "apache", "hadoop", "fs", "Path"]
