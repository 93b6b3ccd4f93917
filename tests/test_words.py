"""Topic reports, keyword sets and recommendations against plain Python."""

import hashlib
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from scholarflow.operators import overlap
from scholarflow.plans import corpus, maps, search
from scholarflow.sources.tables import read_table, read_works


def words_of(text):
    plain = re.sub("<[^>]+>", " ", text).lower()
    return set("".join(c if unicodedata.category(c)[0] in "LM" else " " for c in plain).split())


def corpus_texts(works):
    """Words of each corpus paper, over all of its rows."""
    found = defaultdict(set)
    for r in works:
        if r.type == "journal-article" and r.abstract is not None and r.author and r.author[0].family is not None:
            if r.doi and all(re.search(k, r.abstract, re.I) for k in corpus.DEFAULT_KEYWORDS):
                found[hashlib.sha256(r.doi.encode()).hexdigest()[:10]] |= words_of(r.abstract)
    return found


@pytest.mark.parametrize("which, k", [("sf01", 8), ("odd", 3)])
def test_topic_report(spark, request, which, k):
    tables = request.getfixturevalue(which)
    report = {r.cluster: r for r in maps.topic_report(spark, tables, k=k, table_name="topics_test").collect()}
    cluster = {r.id: r.cluster for r in spark.table("topics_test").collect()}
    points = {r.id: np.asarray(r.embeddings, float) for r in search.corpus_points(spark, tables).collect()}
    assert cluster.keys() == points.keys()
    texts = corpus_texts(read_works(spark, tables).select("type", "abstract", "author", "doi").collect())
    titles = defaultdict(set)
    for r in corpus.corpus(spark, tables).collect():
        titles[r.uuid].add(r.title)
    everywhere = Counter(w for i in cluster for w in texts[i])
    assert report.keys() == set(cluster.values())
    for c, row in report.items():
        own = [i for i in cluster if cluster[i] == c]
        assert row.papers == len(own) and row.title in titles[row.central_uuid]
        unit = np.array([points[i] / np.linalg.norm(points[i]) for i in own])
        gaps = np.linalg.norm(unit - unit.mean(axis=0), axis=1)
        assert gaps[own.index(row.central_uuid)] <= gaps.min() + 1e-9
        a = Counter(w for i in own for w in texts[i])
        assert row.words == sorted(a, key=lambda w: (-2 * a[w] / (everywhere[w] + len(own)), w))[:10]


def test_many_keyword_sets_are_counted_in_one_pass(spark, sf01):
    """More sets than a number has bits; an empty set finds every reachable paper."""
    works, export = read_works(spark, sf01), read_table(spark, sf01, "external_papers")
    specs = [(f"s{i}", ["adaptation", "mortality", "heat", "(?:no)such"][i % 4 : i % 4 + 1]) for i in range(70)]
    rows = {r.corpus_name: r for r in overlap.keyword_set_recall(works, export, [*specs, ("all", [])]).collect()}
    assert rows["all"].found == rows["all"].reachable > 0
    assert all(r.found <= r.reachable <= r.known for r in rows.values())
    for i in range(4, 70):
        assert rows[f"s{i}"][1:] == rows[f"s{i % 4}"][1:]
    assert rows["s3"].papers == 0 and rows["s3"].precision is None


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_recommendations(spark, request, which):
    tables = request.getfixturevalue(which)

    def vectors(name):
        valid = defaultdict(set)
        for r in read_table(spark, tables, name).collect():
            v = r.embeddings
            if v is not None and len(v) == 32 and all(x is not None and np.isfinite(x) for x in v) and any(v):
                valid[r.id].add(tuple(v))
        return {i: np.array(list(v)[0]) / np.linalg.norm(list(v)[0]) for i, v in valid.items() if len(v) == 1}

    export = read_table(spark, tables, "external_papers").select("key", "doi").collect()
    listed = {re.sub("(?i)^(doi:|https?://[^/]+/)", "", r.doi.strip()).lower() for r in export if r.doi is not None}
    library = {i: v for i, v in vectors("csv_vectors").items() if i in {r.key for r in export}}
    dois = defaultdict(set)
    for r in read_works(spark, tables).select("doi").where("doi IS NOT NULL").collect():
        dois[hashlib.sha256(r.doi.encode()).hexdigest()[:10]].add(r.doi.strip().lower())
    papers = {i: v for i, v in vectors("paper_vectors").items() if i in dois and not dois[i] & listed}
    found = search.library_recommendations(spark, tables).collect()
    assert {r.uuid for r in found} == papers.keys() and len(found) == len(papers)
    keys, matrix = list(library), np.array(list(library.values()))
    for r in found:
        scores = matrix @ papers[r.uuid]
        assert r.cos_sim == pytest.approx(scores.max(), abs=1e-12)
        assert scores[keys.index(r.nearest_key)] >= scores.max() - 1e-9
    assert [(-r.cos_sim, r.uuid) for r in found] == sorted((-r.cos_sim, r.uuid) for r in found)
