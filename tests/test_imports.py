import os
import tempfile

from pyspark.sql import functions as F

from scholarflow.operators.imports import import_corpus
from scholarflow.plans import corpus as corpus_plans
from scholarflow.sources.csv import read_csv_export


def test_csv_export_quoting_nulls_and_header_rename(spark):
    # A made-up export with awkward quoting.
    text = (
        'Key,Publication Year,Abstract Note,Extra\n'
        'AAA11111,2019.0,"Heat, health and ""cold"" days\nacross towns",NA\n'
        'BBB22222,n.d.,,""\n'
    )
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export.csv")
    with open(path, "w") as fh:
        fh.write(text)
    df = import_corpus(read_csv_export(spark, path), id_column="Key", text_column="Abstract Note")
    assert df.columns == ["uuid", "publication_year", "abstract", "extra"]
    rows = {r.uuid: r for r in df.collect()}
    assert rows["AAA11111"].abstract == 'Heat, health and "cold" days\nacross towns'
    assert rows["AAA11111"].publication_year == "2019.0"
    assert rows["AAA11111"].extra == "NA"
    assert rows["BBB22222"].publication_year == "n.d."
    assert rows["BBB22222"].abstract is None


def test_lookup_by_ids(spark, sf01):
    papers = corpus_plans.corpus(spark, sf01)
    some = [r.uuid for r in papers.select("uuid").distinct().orderBy("uuid").limit(2).collect()]
    ids = some + some[:1] + ["none-such", "o'brien", some[0].upper()]
    got = corpus_plans.lookup_papers_by_id(spark, sf01, ids)
    want = papers.filter(F.col("uuid").isin(some))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() >= 2


def test_apply_columns_renders_text(spark, sf001):
    df = corpus_plans.apply_columns(spark, sf001)
    assert all(t == "string" for _, t in df.dtypes)
    assert "container_title" in df.columns
    raw = spark.read.parquet(f"{sf001}/works_raw.parquet")
    assert df.count() == raw.count()
    upper = corpus_plans.apply_columns(spark, sf001, func=lambda c: F.upper(c.cast("string")))
    assert upper.filter(F.col("type").isNotNull()).select("type").first()[0].isupper()


def test_lookup_with_a_long_id_list(spark, sf01):
    papers = corpus_plans.corpus(spark, sf01)
    some = [r.uuid for r in papers.select("uuid").distinct().orderBy("uuid").limit(5).collect()]
    ids = some + [f"{i:010x}" for i in range(corpus_plans.MAX_LITERAL_IDS + 10)]
    got = corpus_plans.lookup_papers_by_id(spark, sf01, ids)
    want = papers.filter(F.col("uuid").isin(some + [f"{i:010x}" for i in range(corpus_plans.MAX_LITERAL_IDS + 10)]))
    assert got.columns == papers.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
