import os
import tempfile

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows, duck, spark_rows
from scholarflow.encoders import get_encoder
from scholarflow.operators.corpus import select_corpus
from scholarflow.plans import corpus as corpus_plans
from scholarflow.plans import fulltext
from scholarflow.plans.embeddings import embed_corpus, ensure_same_encoder
from scholarflow.plans.sql import expected_sql
from scholarflow.plans.works import ingest_works
from scholarflow.streaming import jobs
from scholarflow.streaming.sources import table_stream


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_stream_ingest_equals_batch(spark, sf001):
    got = jobs.stream_ingest_works(spark, sf001)
    assert_same_rows(got, duck(sf001, expected_sql("ingest_works")))
    again = jobs.stream_ingest_works(spark, sf001)  # a rerun reads its checkpoint: no repeats
    assert again.count() == got.count()


def test_stream_corpus_counts_embeddings_and_worklist(spark, sf01):
    want = _sorted(corpus_plans.corpus(spark, sf01))
    for _ in range(2):  # a rerun appends nothing
        assert _sorted(jobs.stream_build_corpus(spark, sf01, table_name="streamed_papers")) == want
        assert _sorted(spark.table("streamed_papers")) == want
    counts = {r.year: r.works for r in jobs.stream_count_by_year(spark, sf01).collect()}
    raw = spark.read.parquet(f"{sf01}/works_raw.parquet").filter("type = 'journal-article'")
    want = {r.year: r["count"] for r in raw.groupBy(F.get(F.get("published.date_parts", 0), 0).alias("year")).count().collect()}
    assert counts == want
    assert _sorted(jobs.stream_missing_fulltext(spark, sf01)) == _sorted(fulltext.missing_fulltext(spark, sf01))


def test_stream_embeddings_match_batch_vectors(spark, sf001):
    streamed = jobs.stream_embed_corpus(spark, sf001, encoder_name="hashing-16", table_name="streamed_vectors")
    ensure_same_encoder(spark, "streamed_vectors", get_encoder("hashing-16"))
    corpus_plans.build_corpus(spark, sf001, table_name="stream_check")
    batch = embed_corpus(spark, sf001, encoder_name="hashing-16", corpus_name="stream_check")
    assert _sorted(streamed) == _sorted(batch)


def _land_in_two_waves(spark, works, land):
    """Write the works as several files: the first wave now, the second returned for later."""
    staged = os.path.join(land, "staged")
    works.repartition(6, "shard").write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    target = os.path.join(land, "works_raw.parquet")
    os.makedirs(target)
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(target, f))
    return [(os.path.join(staged, f), os.path.join(target, f)) for f in files[2:]]


def test_restart_after_stop_neither_loses_nor_repeats(spark, sf01):
    land = tempfile.mkdtemp(prefix="landing-")
    works = spark.read.parquet(f"{sf01}/works_raw.parquet")
    later = _land_in_two_waves(spark, works, land)
    out, cp = os.path.join(land, "out"), os.path.join(land, "cp")
    first = jobs.start_corpus(table_stream(spark, land, "works_raw", max_files_per_trigger=1), out, cp)
    first.awaitTermination()
    for src, dst in later:
        os.link(src, dst)
    # A new query on the same checkpoint: only the new files are read.
    second = jobs.start_corpus(table_stream(spark, land, "works_raw", max_files_per_trigger=1), out, cp)
    second.awaitTermination()
    assert _sorted(spark.read.parquet(out)) == _sorted(select_corpus(works))


def test_running_year_counts_survive_a_restart(spark, sf01):
    land = tempfile.mkdtemp(prefix="landing-years-")
    works = spark.read.parquet(f"{sf01}/works_raw.parquet")
    later = _land_in_two_waves(spark, works, land)
    out, cp = os.path.join(land, "out"), os.path.join(land, "cp")
    first = jobs.start_year_counts(table_stream(spark, land, "works_raw", max_files_per_trigger=2), out, cp)
    first.awaitTermination()
    for src, dst in later:
        os.link(src, dst)
    second = jobs.start_year_counts(table_stream(spark, land, "works_raw", max_files_per_trigger=2), out, cp)
    second.awaitTermination()
    got = {r.year: r.works for r in spark.read.parquet(out).collect()}
    arts = works.filter("type = 'journal-article'")
    want = {r.year: r["count"] for r in arts.groupBy(F.get(F.get("published.date_parts", 0), 0).alias("year")).count().collect()}
    assert got == want


def test_stream_year_counts_match_sql(spark, sf001):
    assert_same_rows(jobs.stream_count_by_year(spark, sf001), duck(sf001, expected_sql("journal_article_year_counts")))
