import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scholarflow.functions.vectors import cosine_similarity, cosines
from scholarflow.operators.neighbors import nearest_neighbors
from scholarflow.operators.search import batch_top_hits


def _brute_cos(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    if not (np.isfinite(a).all() and np.isfinite(b).all()) or na == 0 or nb == 0:
        return None
    return float(a @ b / (na * nb))


def test_cosine_edge_cases(spark):
    df = spark.createDataFrame(
        [([1.0, 0.0], [1.0, 1.0]), ([0.0, 0.0], [1.0, 1.0]), ([float("nan"), 1.0], [1.0, 1.0]), (None, [1.0, 1.0])],
        "a array<float>, b array<float>",
    )
    got = [r[0] for r in df.select(cosine_similarity("a", "b")).collect()]
    assert got[0] == pytest.approx(2 ** -0.5)
    assert got[1:] == [None, None, None]
    bad = spark.createDataFrame([([1.0, 0.0], [1.0, 1.0, 1.0])], "a array<float>, b array<float>")
    with pytest.raises(Exception):
        bad.select(cosine_similarity("a", "b")).collect()


def test_neighbors_across_blocks_match_brute_force(spark):
    rng = np.random.default_rng(7)
    vecs = rng.normal(size=(40, 4))
    vecs[5] = vecs[6]  # an exact tie between two candidates
    rows = [(f"p{i:02d}", [float(x) for x in v]) for i, v in enumerate(vecs)]
    points = spark.createDataFrame(rows, "uuid string, embeddings array<float>")
    got = nearest_neighbors(points, k=3, dim=4, block_rows=7).collect()
    f32 = {u: np.asarray(np.float32(v), float) for u, v in rows}
    want = {}
    for u, a in f32.items():
        scored = sorted(((-_brute_cos(a, b), w) for w, b in f32.items() if w != u))
        want[u] = [(w, -s) for s, w in scored[:3]]
    assert len(got) == 40 * 3
    for r in got:
        w, s = want[r.uuid][r.rank - 1]
        assert r.neighbor == w
        assert r.cos_sim == pytest.approx(s, abs=1e-12)


@pytest.mark.parametrize("question_block", [512, 2])
def test_batch_top_hits_match_brute_force(spark, question_block):
    rng = np.random.default_rng(3)
    n, d = 120, 4
    vecs = rng.normal(size=(n, d))
    vecs[3] = 0.0  # a zero vector scores null
    rows = [(f"u{i % 100:03d}", [float(x) for x in v]) for i, v in enumerate(vecs)]  # repeated ids
    vectors = spark.createDataFrame(rows, "id string, embeddings array<float>").repartition(5)
    corpus = spark.createDataFrame([(f"u{i:03d}",) for i in range(0, 100, 2)] + [(None,)], "uuid string")
    qs = [(1, [1.0, 0.0, 0.0, 0.0]), (2, [0.0, 0.0, 0.0, 0.0]), (3, None), (4, [0.5, -1.0, 2.0, 0.1])]
    questions = spark.createDataFrame(qs, "question_id bigint, embedding array<float>")
    got = batch_top_hits(corpus, vectors, questions, k=7, dim=4, question_block=question_block).collect()
    keep = {f"u{i:03d}" for i in range(0, 100, 2)}
    for qid, q in qs:
        if q is None:
            assert not [r for r in got if r.question_id == qid]
            continue
        best = {}
        for u, v in rows:
            if u in keep:
                s = _brute_cos(np.float32(q), np.float32(v))
                if u not in best or (s is not None and (best[u] is None or s > best[u])):
                    best[u] = s if u not in best or best[u] is None or s is not None else best[u]
        ranked = sorted(best.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))[:7]
        mine = sorted((r.rank, r.uuid, r.cos_sim) for r in got if r.question_id == qid)
        assert [m[1] for m in mine] == [u for u, _ in ranked]
        for (_, _, s), (_, w) in zip(mine, ranked):
            assert (s is None and w is None) or s == pytest.approx(w, abs=1e-12)


def test_batched_cosine_matches_expression_form(spark):
    from scholarflow.functions.vectors import cosine_to_constant, cosine_to_constant_batched

    rows = [([1.0, 2.0, 2.0],), ([0.0, 0.0, 0.0],), ([float("nan"), 1.0, 1.0],), (None,), ([float("inf"), 0.0, 1.0],), ([-3.0, 0.5, 1.0],)]
    df = spark.createDataFrame(rows, "v array<float>")
    q = [0.5, -1.0, 2.0]
    got = df.select(cosine_to_constant_batched("v", q).alias("a"), cosine_to_constant("v", q).alias("b")).collect()
    for r in got:
        assert (r.a is None and r.b is None) or r.a == pytest.approx(r.b, abs=1e-12)
    assert [r.a is None for r in got] == [False, True, True, True, True, False]
    zero_q = df.select(cosine_to_constant_batched("v", [0.0, 0.0, 0.0]).alias("a")).collect()
    assert all(r.a is None for r in zero_q)
    bad = spark.createDataFrame([([1.0, 2.0],)], "v array<float>")
    with pytest.raises(Exception):
        bad.select(cosine_to_constant_batched("v", q)).collect()


def test_check_vectors_stores_invalid_and_usable_rows(spark, sf01):
    from scholarflow.plans import search as search_plans

    report = search_plans.check_vectors(spark, sf01, table_prefix="checked")
    invalid = spark.table("checked_invalid")
    ok = spark.table("checked_ok")
    stored = spark.read.parquet(f"{sf01}/paper_vectors.parquet")
    assert set(r.reason for r in invalid.select("reason").distinct().collect()) <= {"null", "length", "not_finite", "zero_norm"}
    assert invalid.count() > 0
    assert ok.count() == ok.select("id").distinct().count() == report.filter("status = 'ok'").count()
    assert stored.count() >= invalid.count() + ok.count()


def test_block_top_k_with_repeated_candidates_across_blocks(spark):
    from scholarflow.operators.blocks import block_top_k

    rng = np.random.default_rng(21)
    cand_rows = [(f"c{i % 30:02d}", [float(x) for x in rng.normal(size=3)]) for i in range(45)]  # repeated keys
    cand_rows.append(("c99", [0.0, 0.0, 0.0]))  # scores null
    query_rows = [(i, [float(x) for x in rng.normal(size=3)]) for i in range(11)]
    queries = spark.createDataFrame(query_rows, "q_key bigint, q_vec array<float>")
    cands = spark.createDataFrame(cand_rows, "c_key string, c_vec array<float>")
    got = block_top_k(queries, cands, k=4, dim=3, query_key_type="bigint", block_rows=4).collect()
    for qid, qv in query_rows:
        best = {}
        for key, v in cand_rows:
            s = _brute_cos(np.float32(qv), np.float32(v))
            if key not in best or (s is not None and (best[key] is None or s > best[key])):
                best[key] = s if key not in best or s is not None else best[key]
        want = sorted(best.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))[:4]
        mine = sorted((r.rank, r.c_key, r.cos_sim) for r in got if r.q_key == qid)
        assert [m[1] for m in mine] == [key for key, _ in want]
        for (_, _, s), (_, w) in zip(mine, want):
            assert (s is None and w is None) or s == pytest.approx(w, abs=1e-12)


def test_scoring_copies_few_vectors_at_once():
    matrix = np.random.default_rng(1).normal(size=(5000, 768)).astype(np.float32)
    vectors, query = pd.Series(list(matrix)), np.ones(768)
    tracemalloc.start()
    try:
        scores = cosines(vectors, query)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = matrix.astype(float) @ query / np.linalg.norm(matrix.astype(float), axis=1) / np.linalg.norm(query)
    assert np.allclose(scores.to_numpy(float), expected)
    # Less than the vectors themselves take.
    assert peak < matrix.nbytes
