"""Vector validation on a vectors table built here, odd rows included."""

from scholarflow.operators import vectors


def test_vector_report_and_splits(spark):
    good = [1.0, 0.0, 0.0]
    other = [0.0, 1.0, 0.0]
    # Made-up vectors for the test.
    rows = [
        ("ok1", good), ("ok1", good),            # two copies of one vector
        ("conf", good), ("conf", other),         # two different valid vectors
        ("zero", [0.0, 0.0, 0.0]),
        ("nan", [float("nan"), 1.0, 0.0]),
        ("short", [1.0, 0.0]),
        ("null", None),
        ("mixed", None), ("mixed", other),       # one invalid, one valid copy
    ]
    df = spark.createDataFrame(rows, "id string, embeddings array<float>")
    report = {r.id: (r.rows, r.valid_rows, r.distinct_valid, r.status) for r in vectors.vector_report(df, dim=3).collect()}
    assert report == {
        "ok1": (2, 2, 1, "ok"),
        "conf": (2, 2, 2, "conflict"),
        "zero": (1, 0, 0, "missing"),
        "nan": (1, 0, 0, "missing"),
        "short": (1, 0, 0, "missing"),
        "null": (1, 0, 0, "missing"),
        "mixed": (2, 1, 1, "ok"),
    }
    reasons = sorted((r.id, r.reason) for r in vectors.invalid_vectors(df, dim=3).collect())
    assert reasons == [("mixed", "null"), ("nan", "not_finite"), ("null", "null"), ("short", "length"), ("zero", "zero_norm")]
    kept = {r.id: list(r.embeddings) for r in vectors.ok_vectors(df, dim=3).collect()}
    assert kept == {"ok1": good, "mixed": other}
    corpus = spark.createDataFrame(
        [("ok1", "a"), ("conf", "b"), ("zero", "c"), ("none", "d"), ("none", "e"), ("x", None)], "uuid string, abstract string"
    )
    pending = sorted(tuple(r) for r in vectors.pending_embeddings(corpus, df, dim=3).collect())
    # A paper with any valid vector (even conflicting ones) is not pending.
    assert pending == [("none", 2), ("zero", 1)]
