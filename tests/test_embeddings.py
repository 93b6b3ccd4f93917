import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scholarflow.encoders import TextEncoder, check_compatible, get_encoder
from scholarflow.encoders.hashing import hashing_encoder
from scholarflow.plans import corpus as corpus_plans
from scholarflow.plans import embeddings
from scholarflow.sinks.tables import table_properties


def test_hashing_encoder_is_deterministic_and_unit_length(spark):
    enc = get_encoder("hashing-64")
    df = spark.createDataFrame([("a", "Heat and health"), ("b", "Heat and health"), ("c", ""), ("d", None)], "id string, t string")
    rows = {r.id: r.v for r in df.select("id", enc.encode("t").alias("v")).collect()}
    assert rows["a"] == rows["b"]
    assert len(rows["a"]) == 64 and np.linalg.norm(rows["a"]) == pytest.approx(1.0, abs=1e-6)
    assert np.linalg.norm(rows["c"]) == pytest.approx(1.0, abs=1e-6)
    assert rows["d"] is None


def test_model_adapter_and_length_check(spark):
    def make():
        return lambda texts: np.array([[len(t), 1.0, 0.0] for t in texts])

    good = TextEncoder("toy-3", 3, make)
    df = spark.createDataFrame([("abc",), ("de",)], "t string")
    assert [r.v for r in df.select(good.encode("t").alias("v")).orderBy("t").collect()] == [[3.0, 1.0, 0.0], [2.0, 1.0, 0.0]]
    bad = TextEncoder("toy-4", 4, lambda: (lambda texts: np.zeros((len(texts), 3))))
    with pytest.raises(Exception):
        df.select(bad.encode("t")).collect()


def test_embed_corpus_stores_one_vector_per_row(spark, sf01):
    stored = embeddings.embed_corpus(spark, sf01, encoder_name="hashing-32")
    papers = corpus_plans.corpus(spark, sf01)
    assert stored.count() == papers.filter(F.col("abstract").isNotNull()).count()
    assert stored.columns == ["id", "embeddings"]
    props = table_properties(spark, "papers_embed_abstracts")
    assert props["scholarflow.encoder"] == "hashing-32" and props["scholarflow.dim"] == "32"
    check_compatible(props, get_encoder("hashing-32"))
    with pytest.raises(ValueError):
        check_compatible(props, get_encoder("hashing-64"))


def test_embed_questions_through_sql_function(spark, sf001):
    got = embeddings.embed_questions(spark, sf001, encoder_name="hashing-16", sql_name="embed_test", vectors_table=None)
    assert got.count() == spark.read.parquet(f"{sf001}/questions.parquet").count()
    via_sql = spark.sql("SELECT embed_test('Heat and health') AS v").first().v
    direct = spark.createDataFrame([("Heat and health",)], "t string").select(
        get_encoder("hashing-16").encode("t").alias("v")).first().v
    assert via_sql == direct


def test_embed_sections_and_all_abstracts(spark, sf001):
    sec = embeddings.embed_sections(spark, sf001, encoder_name="hashing-8")
    assert sec.columns == ["path", "section_num", "embeddings"]
    assert sec.count() == embeddings.sections.split_sections(spark.read.parquet(f"{sf001}/fulltext_html.parquet")).count()
    allv = embeddings.embed_all_abstracts(spark, sf001, encoder_name="hashing-8")
    assert allv.count() == allv.select("id").distinct().count() > 0


def test_search_by_text_matches_brute_force(spark, sf01):
    from scholarflow.encoders.hashing import hashing_batch_fn

    got = embeddings.search_by_text(spark, sf01, k=10, encoder_name="hashing-64").collect()
    papers = corpus_plans.corpus(spark, sf01).select("uuid", "abstract").collect()
    text = spark.read.parquet(f"{sf01}/questions.parquet").filter("question_id = 1000003").first().text
    enc = hashing_batch_fn(64)
    q = enc(np.array([text], dtype=object))[0].astype(float)
    vecs = enc(np.array([p.abstract for p in papers], dtype=object)).astype(float)
    best = {}
    for p, v in zip(papers, vecs):
        s = float(v @ q / (np.linalg.norm(v) * np.linalg.norm(q)))
        best[p.uuid] = max(best.get(p.uuid, -2.0), s)
    want = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.rank, r.uuid) for r in got] == [(i + 1, u) for i, (u, _) in enumerate(want)]
    for r, (_, s) in zip(got, want):
        assert r.cos_sim == pytest.approx(s, abs=1e-5)


def test_questions_refuse_vectors_of_another_encoder(spark, sf001):
    corpus_plans.build_corpus(spark, sf001, table_name="refusal")
    embeddings.embed_corpus(spark, sf001, encoder_name="hashing-32", corpus_name="refusal")
    embeddings.embed_questions(spark, sf001, encoder_name="hashing-32", vectors_table="refusal_embed_abstracts")
    with pytest.raises(ValueError):
        embeddings.embed_questions(spark, sf001, encoder_name="hashing-16", vectors_table="refusal_embed_abstracts")


def test_search_sections_matches_brute_force(spark, sf01):
    from scholarflow.encoders.hashing import hashing_batch_fn
    from scholarflow.operators.sections import section_text, split_sections

    got = embeddings.search_sections(spark, sf01, k=8, encoder_name="hashing-64").collect()
    parts = split_sections(spark.read.parquet(f"{sf01}/fulltext_html.parquet"))
    rows = parts.select("path", "section_num", "title", section_text("html").alias("text")).collect()
    text = spark.read.parquet(f"{sf01}/questions.parquet").filter("question_id = 1000003").first().text
    enc = hashing_batch_fn(64)
    q = enc(np.array([text], dtype=object))[0].astype(float)
    vecs = enc(np.array([r.text for r in rows], dtype=object)).astype(float)
    scored = [(float(v @ q / (np.linalg.norm(v) * np.linalg.norm(q))), r.path, r.section_num, r.title) for v, r in zip(vecs, rows)]
    want = sorted(scored, key=lambda t: (-t[0], t[1], t[2]))[:8]
    assert [(r.rank, r.path, r.section_num, r.title) for r in got] == [(i + 1, p, n, t) for i, (_, p, n, t) in enumerate(want)]
    for r, w in zip(got, want):
        assert r.cos_sim == pytest.approx(w[0], abs=1e-5)


def test_a_named_corpus_is_encoded_by_its_own_columns(spark, sf01):
    from scholarflow.sinks.tables import replace_table

    replace_table(spark.createDataFrame([("k1", "heat waves"), ("k2", None), ("k3", "smoke")], "code string, note string"), "notes 2024")
    got = embeddings.embed_corpus(
        spark, sf01, encoder_name="hashing-8", corpus_name="notes 2024", id_column="code", text_column="note"
    )
    assert {r.id for r in got.collect()} == {"k1", "k3"}


def test_any_sentence_can_be_searched_without_replacing_tables(spark, sf001):
    corpus_plans.build_corpus(spark, sf001)
    stored = embeddings.embed_corpus(spark, sf001, encoder_name="hashing-8").count()
    sentence = corpus_plans.corpus(spark, sf001).first().abstract
    hits = embeddings.search_by_text(spark, sf001, k=3, encoder_name="hashing-64", question=sentence).collect()
    assert hits[0].cos_sim == pytest.approx(1.0, abs=1e-5)
    kept = spark.table("papers_embed_abstracts")
    assert kept.count() == stored and len(kept.first().embeddings) == 8


def test_models_read_whole_texts():
    from scholarflow.encoders import get_encoder, whole_texts

    assert get_encoder("some-model@12").dim == 12
    # A stand-in for a model that reads three words at most: it counts them.
    seen = []

    def encode(parts):
        seen.extend(parts)
        return np.array([[len(p.split()), 1.0] for p in parts])

    vectors = whole_texts(encode, 3)(["a b c d e f g", "a", ""])
    assert seen == ["a b c", "d e f", "g", "a", ""]
    assert vectors.tolist() == [[(3 * 3 + 3 * 3 + 1) / 7, 1.0], [1.0, 1.0], [0.0, 1.0]]


def test_models_read_long_texts_without_spaces(monkeypatch):
    import sys
    from types import SimpleNamespace

    # A stand-in for a model with a token for each character and two marks; it cuts what exceeds ten.
    class Model:
        max_seq_length = 10

        def __init__(self, name):
            self.tokenizer = lambda text, **_: {"input_ids": [0, *map(ord, text), 0]}

        def encode(self, parts, **_):
            read.extend(part[:8] for part in parts)
            return np.ones((len(parts), 2))

    read = []
    monkeypatch.setitem(sys.modules, "sentence_transformers", SimpleNamespace(SentenceTransformer=Model))
    texts = ["熱波と健康に関する長期的な調査の結果を報告する", "ab cdefgh ijklmnopqrstuvw xyz", " ", ""]
    assert get_encoder("some-model@2").make_batch_fn()(texts).shape == (4, 2)
    assert "".join(read).replace(" ", "") == "".join(texts).replace(" ", "")
    assert "ab" in read and "cdefgh" in read


def test_search_encodes_only_what_the_stored_vectors_lack(spark, sf01):
    name = "hashing-64"
    full = embeddings.search_by_text(spark, sf01, k=10, encoder_name=name).collect()
    papers = corpus_plans.corpus(spark, sf01)
    encoder = get_encoder(name)
    half = embeddings.embed_rows(papers.where("crc32(uuid) % 2 = 0"), encoder)
    embeddings.store_vectors(half, "half_vectors", encoder)
    assert embeddings.search_by_text(spark, sf01, k=10, encoder_name=name, vectors_table="half_vectors").collect() == full
    parts = embeddings.section_vectors(spark, sf01, encoder).where("section_num % 2 = 0")
    embeddings.store_vectors(parts, "half_sections", encoder)
    want = embeddings.search_sections(spark, sf01, k=8, encoder_name=name).collect()
    assert embeddings.search_sections(spark, sf01, k=8, encoder_name=name, vectors_table="half_sections").collect() == want
    with pytest.raises(ValueError):
        embeddings.search_by_text(spark, sf01, encoder_name="hashing-32", vectors_table="half_vectors")


def test_encoder_holds_few_texts_at_once():
    texts = pd.Series(["rain and rivers " * 20] * 2000)
    encode = hashing_encoder().udf().func
    tracemalloc.start()
    try:
        rows = sum(len(part) for part in encode(iter([texts])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # Less than all vectors in double precision.
    assert rows == 2000 and peak < 2000 * 768 * 8
