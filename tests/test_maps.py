import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scholarflow.operators.maps import project_2d
from scholarflow.plans import maps, search


def _numpy_map(vecs):
    u = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    cov = np.cov(u, rowvar=False)
    w, v = np.linalg.eigh(cov)
    axes = v[:, np.argsort(w)[::-1][:2]]
    for j in range(2):
        i = np.argmax(np.abs(axes[:, j]))
        if axes[i, j] < 0:
            axes[:, j] *= -1
    centered = u - u.mean(axis=0)
    return centered @ axes


def test_projection_matches_numpy_on_planted_points(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(60, 6)) * np.array([5, 2, 0.5, 0.2, 0.1, 0.1]) + np.array([3, 0, 0, 0, 0, 0])
    rows = [(f"p{i}", [float(x) for x in v]) for i, v in enumerate(base)]
    df = spark.createDataFrame(rows, "id string, embeddings array<float>")
    got = {r.id: (r.x, r.y) for r in project_2d(df).collect()}
    want = _numpy_map(np.array([np.float32(v) for _, v in rows], dtype=float))
    for i, (x, y) in enumerate(want):
        gx, gy = got[f"p{i}"]
        assert gx == pytest.approx(x, abs=1e-6) and gy == pytest.approx(y, abs=1e-6)


def test_map_papers_laws(spark, sf01):
    pts = maps.map_papers_2d(spark, sf01).toPandas()
    assert len(pts) == search.corpus_points(spark, sf01).count() > 2
    assert abs(pts.x.sum()) < 1e-9 and abs(pts.y.sum()) < 1e-9
    assert pts.x.var() >= pts.y.var()


def test_topic_map_shape(spark, sf01):
    tm = maps.topic_map(spark, sf01)
    assert tm.columns == ["source", "uuid", "title", "topic", "x", "y", "top_hit"]
    pdf = tm.toPandas()
    assert set(pdf.source) == {"papers", "csv"}
    assert not pdf.duplicated(["source", "uuid"]).any()
    assert not pdf[pdf.source == "csv"].top_hit.any()
    assert 0 < pdf.top_hit.sum() <= 30
    assert abs(pdf.x.sum()) < 1e-9


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_clusters_are_a_fixed_point(spark, request, which):
    tables = request.getfixturevalue(which)
    got = maps.cluster_abstracts(spark, tables).toPandas()
    pts = search.corpus_points(spark, tables).toPandas()
    vec = {r.id: np.asarray(r.embeddings, float) for r in pts.itertuples()}
    assert set(got.id) == set(vec) and len(got) == len(vec)
    u = np.array([vec[i] / np.linalg.norm(vec[i]) for i in got.id])
    labels = got.cluster.to_numpy()
    assert len(set(labels)) == 8
    cents = np.array([u[labels == c].mean(axis=0) for c in range(8)])
    d = ((u[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(u)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-6)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_search_recall(spark, request, which):
    tables = request.getfixturevalue(which)
    approx = maps.approx_semantic_search(spark, tables).toPandas()
    exact = search.batch_search(spark, tables).toPandas()
    recalls = []
    for qid, grp in exact.groupby("question_id"):
        mine = approx[approx.question_id == qid]
        assert not mine.uuid.duplicated().any()
        recalls.append(len(set(mine.uuid) & set(grp.uuid)) / len(grp))
        best = dict(zip(grp.uuid, grp.cos_sim))
        for r in mine.itertuples():
            if r.uuid in best and best[r.uuid] == best[r.uuid]:
                assert r.cos_sim == pytest.approx(best[r.uuid], rel=1e-6)
        assert list(mine.sort_values("rank").cos_sim.fillna(-9)) == sorted(mine.cos_sim.fillna(-9), reverse=True)
    assert np.mean(recalls) >= 0.9 and min(recalls) >= 0.7, recalls


def test_search_index_is_stored_once_and_small(spark, sf01):
    files = maps.vector_index(spark, sf01).inputFiles()
    assert maps.vector_index(spark, sf01).inputFiles() == files
    sizes = {"code": 0, "embeddings": 0}
    for file in files:
        meta = pq.ParquetFile(file.removeprefix("file://")).metadata
        for group in range(meta.num_row_groups):
            for i in range(meta.num_columns):
                column = meta.row_group(group).column(i)
                name = column.path_in_schema.split(".")[0]
                if name in sizes:
                    sizes[name] += column.total_compressed_size
    # A search reads the codes of all papers, and few vectors are scored.
    assert 0 < sizes["code"] < sizes["embeddings"] / 4


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_map_matches_numpy_on_real_vectors(spark, request, which):
    tables = request.getfixturevalue(which)
    points = search.corpus_points(spark, tables).toPandas()
    ids = list(points.id)
    vecs = np.array([np.asarray(v, dtype=np.float32) for v in points.embeddings], dtype=float)
    want = _numpy_map(vecs)
    got = {r.id: (r.x, r.y) for r in maps.map_papers_2d(spark, tables).collect()}
    for i, pid in enumerate(ids):
        assert got[pid][0] == pytest.approx(want[i, 0], abs=1e-6)
        assert got[pid][1] == pytest.approx(want[i, 1], abs=1e-6)
