"""The whole review in one run, and vectors that are shared between corpora."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scholarflow.encoders import TextEncoder, get_encoder
from scholarflow.encoders.store import with_text_vectors
from scholarflow.plans import corpus as corpus_plans
from scholarflow.plans import embeddings, review
from scholarflow.plans.works import ingest_works_wide_authors, wide_works_dir
from scholarflow.sinks.stages import StageLog
from scholarflow.sinks.tables import table_properties


def counting_encoder(spark, name):
    """Two numbers for a text, and how many texts were encoded."""
    seen = spark.sparkContext.accumulator(0)

    def make():
        def encode(texts):
            seen.add(len(texts))
            return np.array([[len(t), 1.0] for t in texts])

        return encode

    return TextEncoder(name, 2, make), seen


def test_each_distinct_text_is_encoded_once(spark):
    encoder, seen = counting_encoder(spark, "counting-once")
    rows = [("a", "heat"), ("b", "heat"), ("b", "heat"), (None, ""), ("c", None), ("d", "a flood")]
    got = with_text_vectors(spark.createDataFrame(rows, "id string, abstract string"), encoder)
    want = sorted((i or "", None if t is None else [float(len(t)), 1.0]) for i, t in rows)
    assert sorted((r.id or "", r.embeddings) for r in got.collect()) == want
    assert seen.value == 3
    more = spark.createDataFrame([("e", "heat"), ("f", "smoke")], "id string, abstract string")
    assert {r.id: r.embeddings[0] for r in with_text_vectors(more, encoder).collect()} == {"e": 4.0, "f": 5.0}
    assert seen.value == 4


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_named_corpus_gets_its_vectors(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = embeddings.embed_named_corpora(spark, folder, encoder_name="hashing-16")
    want = corpus_plans.build_corpora_from_specs(spark, folder)
    ids = got.groupBy("corpus_name", "id").count()
    assert sorted(map(str, ids.collect())) == sorted(
        map(str, want.groupBy("corpus_name", F.col("uuid").alias("id")).count().collect())
    )
    assert got.where("embeddings IS NULL OR size(embeddings) != 16").isEmpty()
    for name, _ in corpus_plans.corpus_specs(spark, folder):
        table = f"{name}_embed_abstracts"
        assert table_properties(spark, table)["scholarflow.encoder"] == "hashing-16"
        assert spark.table(table).count() == want.where(F.col("corpus_name") == name).count()


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_review_ranks_the_corpus_for_every_question(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = review.review_from_dumps(spark, folder, encoder_name="hashing-64", k=7).collect()
    papers = [r for r in corpus_plans.corpus(spark, folder).collect() if r.uuid is not None]
    encode = get_encoder("hashing-64").make_batch_fn()
    vectors = encode(np.array([p.abstract for p in papers], dtype=object)).astype(float)
    found = {}
    for row in got:
        found.setdefault(row.question_id, []).append(row)
    questions = spark.read.parquet(f"{folder}/questions.parquet").collect()
    assert set(found) == {q.question_id for q in questions}
    facts = {(p.uuid, p.title, p.first_author, p.year) for p in papers}
    for question in questions:
        asked = encode(np.array([question.text], dtype=object))[0].astype(float)
        best = {}
        for paper, vector in zip(papers, vectors):
            score = vector @ asked / np.linalg.norm(vector) / np.linalg.norm(asked)
            best[paper.uuid] = max(score, best.get(paper.uuid, -2.0))
        rows = sorted(found[question.question_id], key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(7, len(best)) + 1))
        assert len({r.uuid for r in rows}) == len(rows)
        assert [r.cos_sim for r in rows] == pytest.approx(sorted(best.values(), reverse=True)[:7], abs=1e-6)
        assert all(r.cos_sim == pytest.approx(best[r.uuid], abs=1e-6) for r in rows)
        assert all((r.uuid, r.title, r.first_author, r.year) in facts for r in rows)


def test_stopped_review_goes_on_where_it_ended(spark, sf001, monkeypatch):
    ingest_works_wide_authors(spark, sf001)
    works = wide_works_dir(spark, sf001)
    questions = spark.createDataFrame([(1, "heat deaths"), (2, None)], "question_id bigint, text string")
    keywords = ["temperature"]

    def broken():
        raise RuntimeError("stopped")

    with pytest.raises(Exception):
        review.review_works(spark, works, questions, TextEncoder("breaks-2", 2, broken), 3, keywords, "resumed")
    # The corpus is complete: building it again would fail here.
    monkeypatch.setattr(review, "select_corpus", lambda *_: broken())
    encoder, seen = counting_encoder(spark, "counting-review")
    first = review.review_works(spark, works, questions, encoder, 3, keywords, "resumed").orderBy("question_id", "rank").collect()
    assert [(r.question_id, r.rank) for r in first] == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3)]
    assert all(r.cos_sim is None for r in first[3:])
    assert [r.uuid for r in first[3:]] == sorted(r.uuid for r in spark.table("resumed").select("uuid").distinct().collect())[:3]
    monkeypatch.setattr(review, "with_text_vectors", lambda *_: broken())
    again = review.review_works(spark, works, questions, encoder, 3, keywords, "resumed").orderBy("question_id", "rank").collect()
    assert again == first
    with pytest.raises(ValueError):
        review.answer_questions(spark.table("resumed"), "resumed_embed_abstracts", questions, get_encoder("hashing-8"))


def test_stage_is_built_again_only_from_other_things(spark, scratch):
    log = StageLog(spark, f"{scratch}/stage-log")
    built = []

    def build(value):
        def rows():
            built.append(value)
            return spark.createDataFrame([(value,)], "v int")

        return rows

    one = log.result("numbers", ["x", 1], build(1))
    assert log.result("numbers", ["x", 1], build(2)).path == one.path
    assert log.result("numbers", ["x", 2], build(3)).rows.first().v == 3
    assert log.result("others", ["x", 1], build(4)).rows.first().v == 4
    assert one.rows.first().v == 1 and built == [1, 3, 4]
