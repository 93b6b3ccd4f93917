import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scholarflow.operators.authors import author_rows, pivot_authors, widen_authors
from scholarflow.operators.works import standardize_headers
from scholarflow.sources import parquet
from scholarflow.sources.files import list_files
from scholarflow.sources.parquet import read_parquet_by_name

import pytest


def test_parquet_files_that_drift_read_by_name(spark):
    folder = tempfile.mkdtemp(prefix="drift-")
    pq.write_table(pa.table({"doi": ["a"], "year": pa.array([2020], pa.int64()), "note": pa.array([None], pa.int32())}), os.path.join(folder, "1.parquet"))
    pq.write_table(pa.table({"doi": ["b"], "year": pa.array([2021.0], pa.float64()), "note": ["text"]}), os.path.join(folder, "2.parquet"))
    pq.write_table(pa.table({"doi": ["c"]}), os.path.join(folder, "3.parquet"))
    df = read_parquet_by_name(spark, folder)
    rows = {r.doi: r for r in df.collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["a"].year == 2020 and rows["b"].year == 2021 and rows["c"].year is None
    assert rows["b"].note == "text" and rows["a"].note is None


def test_drifting_folder_is_halved_only_where_types_change(spark):
    folder = tempfile.mkdtemp(prefix="drift-")
    for i in range(16):
        year = pa.array([i], pa.int64() if i < 11 else pa.float64())
        extra = {"note": ["n"]} if i % 2 else {}
        pq.write_table(pa.table({"year": year, **extra}), os.path.join(folder, f"{i:02d}.parquet"))
    files = sorted(os.path.join(folder, name) for name in os.listdir(folder))
    groups = list(parquet._mergeable_groups(spark, files))
    assert [file for _, group in groups for file in group] == files
    assert len(groups) <= 5
    rows = read_parquet_by_name(spark, folder).orderBy("year").collect()
    assert [(r.year, r.note) for r in rows] == [(i, "n" if i % 2 else None) for i in range(16)]


def test_file_listing_reads_no_contents(spark):
    root = tempfile.mkdtemp(prefix="store-")
    os.makedirs(os.path.join(root, "vol0", "ab"))
    for name, data in [("vol0/ab/ab12.pdf", b"%PDF-1"), ("vol0/ab/x.txt", b"t"), ("top.pdf", b"%PDF-22")]:
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    listing = list_files(spark, root, glob="*.pdf")
    assert listing.columns == ["path", "modificationTime", "length"]
    got = sorted((r.path.rsplit("/", 1)[-1], r.length) for r in listing.collect())
    assert got == [("ab12.pdf", 6), ("top.pdf", 7)]


def test_header_collisions_raise(spark):
    df = spark.createDataFrame([(1, 2)], "`a-b` int, `a.b` int")
    with pytest.raises(ValueError):
        standardize_headers(df)


def test_wide_authors_equal_pivot_of_long_rows(spark, sf01):
    works = spark.read.parquet(f"{sf01}/works_raw.parquet")
    keyed = works.dropDuplicates(["shard", "item"])
    direct = widen_authors(keyed).filter(F.size("author") > 0)
    cols = ["shard", "item", "doi"] + [c for c in direct.columns if c[-2:] in ("_1", "_2", "_3", "_4")]
    pivoted = pivot_authors(author_rows(keyed.filter(F.size("author") > 0)))
    left = sorted(map(tuple, direct.select(*cols).collect()), key=repr)
    right = sorted(map(tuple, pivoted.select(*cols).collect()), key=repr)
    assert left == right and len(left) > 0
