"""Property tests: column functions against plain Python statements of the same rules."""

import re
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scholarflow.functions.text import clean_abstract, matches_all
from scholarflow.operators.topk import best_keys_per_row, unit_rows

# Made-up text drawn from characters that exercise the cleaning rules.
ALPHABET = list("Abstracion <>/p\n\t x") + [" ", " ", "é", "É", "Abstract", "<jats:p>", "</jats:p>"]
texts = st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join)


def python_clean(s):
    s = s.replace("Abstract", "")
    s = re.sub(r"<[^>]+>", "", s)
    s = s.replace("\n", " ")
    start, end = 0, len(s)
    while start < end and unicodedata.category(s[start]) == "Zs":
        start += 1
    while end > start and unicodedata.category(s[end - 1]) == "Zs":
        end -= 1
    return s[start:end]


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=40, max_size=40))
def test_clean_abstract_matches_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_abstract("t").alias("c")).collect()}
    for i, t in enumerate(batch):
        assert got[i] == python_clean(t), repr(t)


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=40, max_size=40), st.sampled_from(["abstract", "é", "ion", "a.s", "<p>"]))
def test_keyword_test_matches_python(spark, batch, keyword):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r.i: r.m for r in df.select("i", matches_all("t", [keyword]).alias("m")).collect()}
    for i, t in enumerate(batch):
        assert got[i] == bool(re.search(keyword, t, re.IGNORECASE | re.DOTALL)), (repr(t), keyword)


@settings(max_examples=60, deadline=None)
@given(st.data(), st.integers(1, 5), st.integers(1, 12), st.integers(1, 5), st.booleans())
def test_best_keys_match_a_plain_sort(data, m, n, k, leave_out):
    # Few directions and keys, so ties, repeated keys and missing scores are common.
    directions = np.array([[1.0, 0.0], [0.0, 1.0], [0.6, 0.8], [-1.0, 0.0], [np.nan, np.nan]])
    queries, vectors = (directions[data.draw(st.lists(st.integers(0, 4), min_size=i, max_size=i))] for i in (m, n))
    keys = np.array(data.draw(st.lists(st.sampled_from("abcdefg"), min_size=n, max_size=n)), dtype=object)
    not_for = np.array(list("abcde")[:m], dtype=object) if leave_out else None
    rows, found, scores = best_keys_per_row(queries, vectors, keys, k, not_for)
    for i, query in enumerate(queries):
        best = {}
        for key, vector in zip(keys, vectors):
            if not_for is None or key != not_for[i]:
                score = (query * vector).sum()
                best[key] = max(best.get(key, -np.inf), -np.inf if np.isnan(score) else score)
        want = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k]
        assert list(zip(found[rows == i], np.nan_to_num(scores[rows == i], nan=-np.inf))) == want


@pytest.mark.parametrize("dim", [3, 32, 768])
def test_equal_vectors_score_equally_in_any_batch(dim):
    rng = np.random.default_rng(dim)
    queries, others = (unit_rows(rng.standard_normal((n, dim))) for n in (7, 500))
    same = unit_rows(rng.standard_normal((1, dim)))
    for size in (0, 1, 2, 15, 500):
        keys = np.array([f"k{i}" for i in range(size + 1)], dtype=object)
        alone = best_keys_per_row(queries[:1], same, keys[:1], 1)[2]
        _, found, scores = best_keys_per_row(queries, np.vstack([same, others[:size]]), keys, size + 1)
        assert scores[list(found).index("k0")] == alone[0]
