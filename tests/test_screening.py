"""The screening list against a plain union-find, and a living corpus kept current."""

import re
from collections import Counter, defaultdict

import pytest
from row_checks import spark_rows

from scholarflow.operators.changes import apply_changes, differences, paired
from scholarflow.operators.screening import screening_list
from scholarflow.plans import corpus as plans
from scholarflow.sources.tables import read_table

CORPUS = "uuid string, doi string, title string, first_author string, year int, abstract string"
EXPORT = "key string, doi string, title string, publication_year string, author string"


def plain_papers(corpus, export):
    """Papers as (dois, keys, corpus rows, titles), by union-find over the records."""
    records = []
    for r in corpus:
        records.append(((r.doi or "").strip().lower(), r.title, str(r.year or ""), r.first_author, None))
    for r in export:
        doi = re.sub(r"(?i)^(doi:|https?://[^/]+/)", "", (r.doi or "").strip()).lower()
        year = re.match(r"\d{4}", r.publication_year or "")
        records.append((doi, r.title, year and year[0], r.author, r.key))
    parent = list(range(len(records)))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    seen = {}
    for i, (doi, title, year, author, _) in enumerate(records):
        name = "".join(c for c in re.sub("<[^>]+>", "", title or "").lower() if c.isalpha() or c.isdecimal())
        family = re.split("[,;]", author or "")[0].strip().lower()
        for key in [("doi", doi)] * bool(doi) + [(name, year, family)] * bool(name and year and family):
            parent[root(i)] = root(seen.setdefault(key, i))
    papers = defaultdict(list)
    for i, record in enumerate(records):
        papers[root(i)].append(record)
    return [
        (
            tuple(sorted({r[0] for r in group if r[0]})),
            tuple(sorted(r[4] for r in group if r[4])),
            sum(r[4] is None for r in group),
            {r[1] for r in group},
        )
        for group in papers.values()
    ]


def check(found, corpus, export):
    want = plain_papers(corpus, export)
    got = [(tuple(r.dois), tuple(r["keys"]), r.corpus_rows, r.title) for r in found]
    assert Counter(g[:3] for g in got) == Counter(w[:3] for w in want)
    titles = defaultdict(set)
    for *paper, names in want:
        titles[tuple(paper)] |= names
    assert all(title in titles[tuple(paper)] for *paper, title in got)


def test_papers_join_through_chains(spark):
    """Made-up records: A-B share a DOI, B-C a name, C-D a DOI again."""
    corpus = [
        ("1", "10.1/A ", "Heat <i>and</i> health", "Lee, Ann", 2001, "x"),
        ("2", "10.1/a", "Another title", "Lee, Ann", 2001, "x"),
        ("3", None, "Heat and health!", "LEE, Bo", 2001, "x"),
        ("4", None, None, None, None, "x"),
        ("4", None, None, None, None, "x"),
        ("5", "", "Heat and health", "Lee, C", None, "x"),
    ]
    export = [
        ("K1", "https://doi.example.org/10.1/Z", "heat, and Health", "2001.0", "Lee; Others"),
        ("K2", "doi:10.1/z", None, "n.d.", None),
        ("K3", None, None, None, None),
        ("K4", " ", "Heat and health", "2002", "Lee"),
    ]
    papers, listed = spark.createDataFrame(corpus, CORPUS), spark.createDataFrame(export, EXPORT)
    found = screening_list(papers, listed).collect()
    check(found, papers.collect(), listed.collect())
    joined = next(r for r in found if "K1" in r["keys"])
    assert (joined.dois, joined["keys"], joined.corpus_rows) == (["10.1/a", "10.1/z"], ["K1", "K2"], 3)


def test_long_chains_and_empty_sources(spark):
    """Made-up records of which each shares the DOI with the last one or the title with the next."""
    rows = [(str(i), f"10.1/{i // 2}", f"title {(i + 1) // 2}", "Lee, A", 2000, "x") for i in range(300)]
    papers, none = spark.createDataFrame(rows, CORPUS), spark.createDataFrame([], EXPORT)
    found = screening_list(papers, none).collect()
    assert [(len(r.dois), r["keys"], r.corpus_rows) for r in found] == [(150, [], 300)]
    assert screening_list(papers.limit(0), none).collect() == []


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_stored_lists_are_screened_once(spark, request, which):
    tables = request.getfixturevalue(which)
    corpus = plans.corpus(spark, tables).collect()
    export = read_table(spark, tables, "external_papers").collect()
    found = plans.screening_list(spark, tables).collect()
    check(found, corpus, export)
    assert Counter(k for r in found for k in r["keys"]) == Counter(r.key for r in export)


def test_a_living_corpus_follows_its_changes(spark, sf01, odd):
    def stored():
        return sorted(map(repr, spark_rows(spark.table("living_test"))))

    def state(tables, column):
        states = plans.changes.corpus_states(plans.read_works(spark, tables), plans.DEFAULT_KEYWORDS, plans.DEFAULT_SINCE)
        return states.where(f"{column} IS NOT NULL").select(f"{column}.*")

    spark.sql("DROP TABLE IF EXISTS living_test")
    listed = plans.corpus_changes(spark, sf01, table_name="living_test")
    new = sorted(map(repr, spark_rows(state(sf01, "new"))))
    assert stored() == new
    assert sorted(map(repr, spark_rows(apply_changes(state(sf01, "old"), listed)))) == new
    assert not listed.isEmpty()
    files = spark.table("living_test").inputFiles()
    plans.corpus_changes(spark, sf01, table_name="living_test")
    assert spark.table("living_test").inputFiles() == files  # a rerun leaves the table as it is
    plans.corpus_changes(spark, odd, table_name="living_test")
    assert stored() == sorted(map(repr, spark_rows(state(odd, "new"))))


def test_kinds_of_change(spark):
    old = [("a", "1", "t", "f", 1, "x"), ("b", "2", "t", None, 1, "x"), ("c", "3", "t", "f", 1, "x")]
    new = [("a", "1", "t", "f", 1, "y"), ("b", "2", "t", None, 1, "x"), ("d", "4", None, "f", 1, "x")]
    before, after = spark.createDataFrame(old, CORPUS), spark.createDataFrame(new, CORPUS)
    found = differences(paired(before, after))
    assert {(r.doi, r.change, r.abstract) for r in found.collect()} == {
        ("1", "changed", "y"),
        ("3", "removed", "x"),
        ("4", "added", "x"),
    }
    twice = apply_changes(apply_changes(before, found), found)
    assert Counter(map(tuple, twice.collect())) == Counter(new)
