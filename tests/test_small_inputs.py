"""Operators on inputs too small for their usual path."""

from scholarflow.operators.maps import kmeans_clusters, project_2d
from scholarflow.operators.neighbors import nearest_neighbors
from scholarflow.operators.overlap import corpus_overlap


def test_neighbors_of_no_or_one_paper(spark):
    empty = spark.createDataFrame([], "uuid string, embeddings array<float>")
    assert nearest_neighbors(empty, k=5, dim=2).count() == 0
    one = spark.createDataFrame([("a", [1.0, 0.0])], "uuid string, embeddings array<float>")
    assert nearest_neighbors(one, k=5, dim=2).count() == 0
    two = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "uuid string, embeddings array<float>")
    assert sorted((r.uuid, r.rank, r.neighbor) for r in nearest_neighbors(two, k=5, dim=2).collect()) == [
        ("a", 1, "b"),
        ("b", 1, "a"),
    ]


def test_overlap_of_one_or_two_corpora(spark):
    tagged = spark.createDataFrame([("x", "u1"), ("x", None), ("y", "u1"), ("y", "u2")], "corpus_name string, uuid string")
    assert corpus_overlap(tagged, ["x"]).count() == 0
    rows = [tuple(r) for r in corpus_overlap(tagged, ["y", "x", "z"]).orderBy("corpus_a", "corpus_b").collect()]
    assert rows == [("x", "y", 1, 2, 1), ("x", "z", 1, 0, 0), ("y", "z", 2, 0, 0)]


def test_clusters_and_map_with_few_points(spark):
    pts = spark.createDataFrame(
        [("a", [1.0, 0.0]), ("b", [1.0, 0.0]), ("c", [0.0, 1.0])], "id string, embeddings array<float>"
    )
    clusters = {r.id: r.cluster for r in kmeans_clusters(pts, k=8).collect()}
    assert clusters["a"] == clusters["b"] != clusters["c"]
    lone = spark.createDataFrame([("a", [1.0, 0.0])], "id string, embeddings array<float>")
    assert [tuple(r) for r in project_2d(lone).collect()] == [("a", 0.0, 0.0)]
