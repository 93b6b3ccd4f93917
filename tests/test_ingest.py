import glob
import gzip
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from scholarflow.operators.ingest import attach_batches, shard_batches
from scholarflow.sinks.parquet import write_sized_parquet
from scholarflow.operators.works import flatten_works
from scholarflow.plans import works
from scholarflow.plans.works import ingest
from scholarflow.sources.dumps import read_dump_items


def _record(i, **extra):
    # Made-up records shaped like a bibliographic dump.
    rec = {
        "DOI": f"10.5555/t{i}",
        "type": "journal-article",
        "title": [f"Title {i}"],
        "container-title": ["Journal of Tests"],
        "published": {"date-parts": [[2000 + i % 20, 5]]},
        "author": [{"given": "Ada", "family": f"F{i}", "affiliation": [{"name": "Inst"}]}],
        "link": [{"URL": "https://example.org/x", "content-type": "application/pdf"}],
        "abstract": "<jats:p>Heat\nand health</jats:p>",
        "ignored-key": 1,
    }
    rec.update(extra)
    return rec


def _write_shard(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as fh:
        json.dump({"items": records}, fh)


def test_dump_items_read_recursively_with_declared_schema(spark):
    root = tempfile.mkdtemp(prefix="dumps-")
    _write_shard(os.path.join(root, "0.json.gz"), [_record(0), _record(1, published=None)])
    _write_shard(os.path.join(root, "nested", "deeper", "2.json.gz"), [_record(2, author=[])])
    with open(os.path.join(root, "notes.txt"), "w") as fh:
        fh.write("not a dump")
    items = read_dump_items(spark, root)
    rows = {(r.shard, r.item): r for r in items.collect()}
    assert set(rows) == {("0.json.gz", 0), ("0.json.gz", 1), ("2.json.gz", 0)}
    assert "ignored_key" not in items.columns
    assert items.schema["link"].dataType.elementType.names == ["url", "content_type", "content_version", "intended_application"]
    flat = {r.doi: r for r in flatten_works(items).collect()}
    assert flat["10.5555/t0"].year == 2000 and flat["10.5555/t1"].year is None
    assert flat["10.5555/t0"].title == "Title 0"
    assert flat["10.5555/t2"].author == []


def test_truncated_dump_fails_the_run(spark):
    root = tempfile.mkdtemp(prefix="dumps-")
    _write_shard(os.path.join(root, "0.json.gz"), [_record(0)])
    good = os.path.join(root, "1.json.gz")
    _write_shard(good, [_record(i) for i in range(50)])
    data = open(good, "rb").read()
    with open(good, "wb") as fh:
        fh.write(data[: len(data) // 2])
    with pytest.raises(Exception):
        read_dump_items(spark, root).count()


def test_shard_batches_order_by_number_and_label_by_range(spark):
    rows = [(f"{n}.json.gz", i) for n in (0, 2, 10, 11, 30) for i in range(n % 3 + 1)]
    items = spark.createDataFrame(rows, "shard string, item int")
    got = {r.shard: (r.shard_number, r.records, r.batch) for r in shard_batches(items, per_batch=2).collect()}
    assert got == {
        "0.json.gz": (0, 1, "0_2"),
        "2.json.gz": (2, 3, "0_2"),
        "10.json.gz": (10, 2, "10_11"),
        "11.json.gz": (11, 3, "10_11"),
        "30.json.gz": (30, 1, "30_30"),
    }


def test_sized_files_and_row_groups(spark):
    out = tempfile.mkdtemp(prefix="sized-") + "/out"
    df = spark.range(0, 2500).selectExpr("id", "cast(id % 2 as string) as part")
    write_sized_parquet(df, out, partition_by="part", rows_per_file=1000, rows_per_row_group=300)
    files = glob.glob(out + "/part=*/*.parquet")
    assert sum(pq.ParquetFile(f).metadata.num_rows for f in files) == 2500
    for f in files:
        meta = pq.ParquetFile(f).metadata
        assert meta.num_rows <= 1000
        assert all(meta.row_group(i).num_rows <= 300 for i in range(meta.num_row_groups))


def test_ingest_rerun_writes_each_batch_once(spark):
    rows = [(f"{n}.json.gz", i, f"10.5555/{n}.{i}") for n in range(6) for i in range(3)]
    items = spark.createDataFrame(rows, "shard string, item int, doi string")
    out = tempfile.mkdtemp(prefix="ingest-") + "/works"
    first_batch = items.filter("shard in ('0.json.gz', '1.json.gz')")
    # A run that stopped after the first batch of two files.
    ingest(spark, first_batch, out, per_batch=2)
    before = {f: os.path.getmtime(f) for f in glob.glob(out + "/batch=0_1/*.parquet")}
    result = ingest(spark, items, out, per_batch=2)
    assert result.count() == 18
    assert sorted(d for d in os.listdir(out) if d.startswith("batch=")) == ["batch=0_1", "batch=2_3", "batch=4_5"]
    after = {f: os.path.getmtime(f) for f in glob.glob(out + "/batch=0_1/*.parquet")}
    assert before == after


def test_ingest_follows_new_and_grown_dump_files(spark):
    def items(sizes):
        rows = [(f"{n}.json.gz", i, f"10.5555/{n}.{i}") for n, size in sizes.items() for i in range(size)]
        return spark.createDataFrame(rows, "shard string, item int, doi string")

    out = tempfile.mkdtemp(prefix="ingest-grown-") + "/works"
    for sizes in ({0: 3, 1: 3, 2: 3}, {0: 3, 1: 3, 2: 3, 5: 3}, {0: 3, 1: 7, 2: 3, 5: 3}, {0: 3, 1: 7, 2: 3, 5: 3}):
        got = sorted(r.doi for r in ingest(spark, items(sizes), out, per_batch=2).collect())
        assert got == sorted(f"10.5555/{n}.{i}" for n, size in sizes.items() for i in range(size))


def test_ingest_reads_corrected_records_in_equal_numbers(spark):
    out = tempfile.mkdtemp(prefix="ingest-corrected-") + "/works"
    # A value that moves to the next column is a correction too.
    for record in (("10.5555/a", "x", None), ("10.5555/a", None, "x"), ("10.5555/b", None, "x")):
        items = spark.createDataFrame([("0.json.gz", 0, *record)], "shard string, item int, doi string, publisher string, volume string")
        assert [(r.doi, r.publisher, r.volume) for r in ingest(spark, items, out).collect()] == [record]


def test_ingest_reads_dump_files_replaced_by_ones_of_equal_size(spark):
    from scholarflow.plans.works import ingest_dumps

    root = tempfile.mkdtemp(prefix="dumps-replaced-")
    out = tempfile.mkdtemp(prefix="works-") + "/works"
    path = os.path.join(root, "0.json.gz")
    for at, doi in enumerate(("10.5555/a", "10.5555/b")):
        # Stored without compression, so that both files have one size.
        with gzip.open(path, "wt", compresslevel=0) as fh:
            json.dump({"items": [_record(0, DOI=doi)]}, fh)
        os.utime(path, (1_000_000 + at, 1_000_000 + at))
        assert [r.doi for r in ingest_dumps(spark, root, out).collect()] == [doi]


def test_stopped_ingest_keeps_the_batches_it_finished(spark, monkeypatch):
    rows = [(f"{n}.json.gz", i, f"10.5555/{n}.{i}") for n in range(6) for i in range(3)]
    items = spark.createDataFrame(rows, "shard string, item int, doi string")
    out = tempfile.mkdtemp(prefix="ingest-stopped-") + "/works"
    written = []

    def write(df, *args, **kwargs):
        if len(written) == 2:
            raise RuntimeError("stopped")
        write_sized_parquet(df, *args, **kwargs)
        written.append(1)

    with monkeypatch.context() as patch:
        patch.setattr(works, "write_sized_parquet", write)
        with pytest.raises(RuntimeError):
            ingest(spark, items, out, per_batch=2, batches_per_commit=1)
    before = {f: os.path.getmtime(f) for f in glob.glob(out + "/batch=*/*.parquet")}
    result = ingest(spark, items, out, per_batch=2, batches_per_commit=1)
    assert sorted(r.doi for r in result.collect()) == sorted(doi for _, _, doi in rows)
    after = {f: os.path.getmtime(f) for f in glob.glob(out + "/batch=*/*.parquet")}
    assert before and before.items() < after.items()


@pytest.mark.parametrize("numbered", [[], ["7.json.gz"]])
def test_ingest_keeps_rows_of_unnumbered_and_unnamed_dump_files(spark, numbered):
    names = [None, *(f"part-{n:05}.json.gz" for n in range(4)), *numbered]
    rows = [(name, i, f"10.5555/{name}.{i}") for name in names for i in range(3)]
    items = spark.createDataFrame(rows, "shard string, item int, doi string")
    out = tempfile.mkdtemp(prefix="ingest-unnumbered-") + "/works"
    for _ in range(2):
        assert sorted(r.doi for r in ingest(spark, items, out, per_batch=2).collect()) == sorted(r[2] for r in rows)


def test_ingest_of_no_items(spark):
    items = spark.createDataFrame([], "shard string, item int, doi string")
    assert ingest(spark, items, tempfile.mkdtemp(prefix="ingest-none-") + "/works").collect() == []


def test_dump_files_of_one_name_in_two_folders(spark):
    from scholarflow.plans.works import ingest_dumps

    root = tempfile.mkdtemp(prefix="dumps-twice-")
    for folder in ("a", "b"):
        _write_shard(os.path.join(root, folder, "0.json.gz"), [_record(i, DOI=f"10.5555/{folder}{i}") for i in range(3)])
    assert ingest_dumps(spark, root, tempfile.mkdtemp(prefix="works-") + "/works").count() == 6


def test_hot_dump_file_is_written_by_several_tasks(spark):
    # One dump file holds most of the rows.
    rows = [("7.json.gz", i, f"10.5555/hot.{i}") for i in range(400)] + [("8.json.gz", 0, "10.5555/cold")]
    items = spark.createDataFrame(rows, "shard string, item int, doi string")
    out = tempfile.mkdtemp(prefix="ingest-hot-") + "/works"
    result = ingest(spark, items, out, per_batch=2, rows_per_file=50, rows_per_row_group=20)
    assert result.count() == 401
    files = glob.glob(out + "/batch=7_8/*.parquet")
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in files]
    assert sum(sizes) == 401 and max(sizes) <= 50 and len(files) >= 8


def test_slots_follow_the_records_of_a_batch(spark):
    items = spark.range(300).selectExpr("'7.json.gz' AS shard", "CAST(id AS int) AS item")
    batches = spark.createDataFrame([("7.json.gz", 250_000, "7_7")], "shard string, records bigint, batch string")
    assert attach_batches(items, batches).select("file_slot").distinct().count() == 3


def test_a_batch_below_the_file_limit_is_written_by_several_tasks(spark):
    # Long texts that don't compress, so that tasks are worth their while.
    items = spark.range(4000).selectExpr(
        "'7.json.gz' AS shard",
        "CAST(id AS int) AS item",
        "CONCAT('10.5555/', id) AS doi",
        "ARRAY_JOIN(TRANSFORM(SEQUENCE(1, 60), i -> SHA2(CONCAT(id, '.', i), 256)), ' ') AS abstract",
    )
    out = tempfile.mkdtemp(prefix="ingest-wide-") + "/works"
    assert ingest(spark, items, out, rows_per_row_group=500).count() == 4000
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(out + "/batch=7_7/*.parquet")]
    assert sum(sizes) == 4000 and max(sizes) < 3000


def test_ingest_dumps_end_to_end(spark):
    from scholarflow.plans.works import ingest_dumps

    root = tempfile.mkdtemp(prefix="dumps-")
    for n in (0, 2, 10):
        _write_shard(os.path.join(root, f"{n}.json.gz"), [_record(n * 10 + i) for i in range(n + 1)])
    out = tempfile.mkdtemp(prefix="ingest-dumps-") + "/works"
    works = ingest_dumps(spark, root, out, per_batch=2)
    assert works.count() == 1 + 3 + 11
    assert sorted(d for d in os.listdir(out) if d.startswith("batch=")) == ["batch=0_2", "batch=10_10"]
    assert works.columns[0] == "doi" and works.columns[-1] == "year"


def test_positions_are_consecutive_across_partitions(spark):
    from scholarflow.operators.positions import with_positions

    rng = __import__("random").Random(5)
    keys = list(range(0, 3000, 3))
    rng.shuffle(keys)
    df = spark.createDataFrame([(k, f"s{k}") for k in keys], "k bigint, s string").repartition(7)
    got = sorted((r.position, r.k) for r in with_positions(df, ["k", "s"], partitions=9).collect())
    assert [p for p, _ in got] == list(range(len(keys)))
    assert [k for _, k in got] == sorted(keys)


def test_dump_stream_ingests_files_as_they_land(spark):
    from scholarflow.streaming.jobs import start_ingest
    from scholarflow.streaming.sources import dump_stream

    root = tempfile.mkdtemp(prefix="landing-dumps-")
    land = os.path.join(root, "in")
    out, cp = os.path.join(root, "out"), os.path.join(root, "cp")
    _write_shard(os.path.join(land, "0.json.gz"), [_record(i) for i in range(3)])
    q = start_ingest(dump_stream(spark, land, max_files_per_trigger=1), out, cp)
    q.awaitTermination()
    _write_shard(os.path.join(land, "1.json.gz"), [_record(10 + i) for i in range(4)])
    q = start_ingest(dump_stream(spark, land, max_files_per_trigger=1), out, cp)
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 7
    assert sorted(r.doi for r in got.collect()) == sorted(f"10.5555/t{i}" for i in [0, 1, 2, 10, 11, 12, 13])
