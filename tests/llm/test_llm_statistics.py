"""Whitening, quality rules and phrases against plain Python over small built rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scholarflow.llm import phrases, queries, rules, whitening

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best_phrases(rows, top: int, least: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, times in counts.items():
        common = {p: a for p, a in times.items() if a >= least and len(p) > 1}
        inside = {
            whole[i : i + size]
            for whole, a in common.items()
            for size in range(2, len(whole))
            for i in range(len(whole) - size + 1)
            if 100 * a >= 80 * times[whole[i : i + size]]
        }
        ranked = []
        for phrase, a in common.items():
            if phrase not in inside:
                parts = [(k, times[phrase[:k]], times[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, x, y in parts)
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.mark.parametrize("least, top", [(3, 50), (30, 2000), (3, 5)])
def test_phrases_equal_a_plain_count(spark, odd_texts, monkeypatch, least, top):
    monkeypatch.setattr(phrases, "_CHUNK_WORDS", 500)  # so that texts fall into many chunks
    rng = random.Random(4)
    words = ["New", "york", "café", "the", "of", "a b", "x,", "end.\n", "\tCITY", "日本"]
    texts = [" ".join(rng.choices(words, (9, 9, 3, 5, 5, 2, 2, 1, 4, 2), k=rng.randint(0, 90))) for _ in range(150)]
    rows = [(rng.choice(["en", "fr", None, "und"]), text, 1, "x") for text in texts + odd_texts[:-1] + texts[:9]]
    docs = spark.createDataFrame(rows, "lang string, text string, n int, prefix string")
    found = phrases.collocations(docs, top=top, least=least).collect()
    want = best_phrases([row[:2] for row in rows], top, least)
    assert want and sorted(map(tuple, found)) == sorted(want)


def test_a_full_filter_changes_no_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_FILTER_BITS", 64)
    rng = random.Random(5)
    rows = [("en", " ".join(f"w{int(rng.expovariate(0.2))}" for _ in range(200))) for _ in range(40)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=5).collect()
    assert sorted(map(tuple, found)) == sorted(best_phrases(rows, 2000, 5))


def rows_from_python(plan) -> int:
    """Rows that the Python steps of a Spark plan handed over when it ran."""
    children = plan.children()
    below = sum(rows_from_python(children.apply(i)) for i in range(children.size()))
    sent = plan.metrics().get("pythonNumRowsReceived")
    return below + (sent.get().value() if sent.isDefined() else 0)


def test_a_common_phrase_is_spelled_once_however_many_tasks_meet_it(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([("en", text)] * 64, "lang string, text string").repartition(16)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        entries = phrases.stripes(docs, 30)
        found = entries.collect()
        sent = rows_from_python(entries._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(found) == 1 + 100 + 99 + 98 + 97 and {row.n for row in found} == {64, 6400}
    assert 0 < sent <= len(found)


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_a_plain_count(odd_texts):
    made_up = ["a b c a b c", "a b a b a", "x\nx\n\n \n x\nx", "p q r\x1cs\x0bt", "#1 <b> | 5% $$", "é!\r\né!\r\n"]
    for text in [t or "" for t in odd_texts] + made_up:
        assert rules.text_counts(text)[:5] == plain_counts(text)


def test_rules_find_a_planted_conjunction():
    rng = np.random.default_rng(2)
    rows = rng.random((6000, 6))
    bad = (rows[:, 1] > 0.6) & (rows[:, 4] <= 0.5) | (rows[:, 2] > 0.9)
    learned = rules.learn(rows[:4000], bad[:4000])
    found = np.any([rules._covered(rule, rows[4000:]) for rule in learned], axis=0)
    assert (found == bad[4000:]).mean() > 0.98
    assert len(learned) <= 6


def test_rules_need_labels_of_both_kinds(spark, documents, odd_texts):
    counts = rules.add_counts(documents(odd_texts))
    for labels in ([(1, 0), (2, 0)], [(1, 1), (None, 0), (3, None), (99, 0)], []):
        learned = rules.fit(counts, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert learned == []
        assert counts.where(rules.verdict(learned)).count() == len(odd_texts)
    assert rules.add_counts(documents([])).count() == 0


def test_rules_judge_held_out_documents(spark, sf01):
    """Learned from half of the labels, the rules agree with the other half."""
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    counts = rules.add_counts(docs).cache()
    learned = rules.fit(counts, labels.where("doc_id % 2 = 0"))
    judged = counts.join(labels.where("doc_id % 2 = 1"), "doc_id").select(
        (rules.verdict(learned) == (labels.quality == 1)).cast("int").alias("right")
    )
    assert judged.selectExpr("avg(right)").first()[0] > 0.95


def test_stored_verdicts(spark, odd):
    found = queries.quality_verdicts(spark, odd)
    texts = Counter(plain_counts(r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect())
    rows = found.collect()
    assert Counter(tuple(r[1:6]) for r in rows) == texts
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)


def spectra():
    rng = np.random.default_rng(3)
    for n, size in ((40, 3), (5, 12), (400, 30)):
        rows = rng.standard_normal((n, size)) * rng.random(size)
        yield np.cov(rows.T, bias=True)
    yield np.diag([2.0, 2, 2, 1, 0, 0])
    yield np.array([[0.0, 1e-9], [1e-9, 0.0]]) + np.eye(2)
    yield np.zeros((3, 3))
    yield np.array([[4.0]])


@pytest.mark.parametrize("matrix", list(spectra()), ids=lambda m: f"{m.shape[0]}-{m.trace():.2f}")
def test_sliced_spectrum_equals_a_full_decomposition(matrix):
    values, vectors = whitening.leading_eigenpairs(matrix, 8)
    every = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(values, every[:8], atol=1e-12 * max(every[0], 1))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11)
    for shift in (every[0] + 1, every.mean() + 0.0123, -1.0):
        assert whitening.eigenvalues_above(matrix, shift) == (every > shift).sum()


def test_vectors_that_cannot_be_whitened_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[1.0, 2.0], [2.0, 2.0], [4.0, 2.0], None, [], [nan, 1.0], [1.0, -inf], [None, 1.0], [1.0], [1.0, 2.0, 3.0]]
    df = spark.createDataFrame([(i, v, "a") for i, v in enumerate(rows)], "id int, v array<float>, i string")
    kept = whitening.usable(df, "v")
    assert sorted(r.id for r in kept.collect()) == [0, 1, 2]
    model = whitening.fit(kept, "v")
    found = {r.id: r.whitened for r in whitening.whiten(kept, model, "v").collect()}
    spread = np.array([1.0, 2.0, 4.0])
    assert np.allclose(np.abs([found[i][0] for i in range(3)]), np.abs(spread - spread.mean()) / spread.std())
    assert all(v[1] is None for v in found.values())  # the second dimension never changes
    assert whitening.identity_error(kept, model, "v") < 1e-12


def test_nothing_to_whiten(spark):
    empty = spark.createDataFrame([(1, None)], "id int, v array<double>")
    kept = whitening.usable(empty, "v")
    model = whitening.fit(kept, "v")
    assert whitening.whiten(kept, model, "v").collect() == []
    assert whitening.identity_error(kept, model, "v") == 0.0


def test_stored_embeddings_are_whitened(spark, odd):
    found = queries.whitened_embeddings(spark, odd).toPandas()
    stored = spark.read.parquet(f"{odd}/embeddings.parquet").toPandas()
    stored = stored[[v is not None and bool(np.isfinite(v).all()) for v in stored.embedding]]
    x = np.floor(1024 * np.stack(stored.embedding).astype(float)).astype(np.int64) + 100000
    n, gaps = len(x), len(x) * x - x.sum(axis=0)
    assert len(found) == 8 * n and set(found.n) == {n}
    assert Counter(found.deviation[found.component == 1]) == Counter((gaps**2).sum(axis=1).tolist())
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(found.groupby("component").explained.first(), values[:8] / values.sum())
    assert found.identity_error.max() < 1e-10
