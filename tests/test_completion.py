"""Filled-in abstracts and papers that only their full text reveals, on built rows."""

from scholarflow.operators.completion import completed_corpus
from scholarflow.operators.fulltext import missed_papers

WORKS = """doi string, type string, title array<string>, abstract string,
    author array<struct<given: string, family: string>>,
    published struct<date_parts: array<array<int>>>, created struct<timestamp: bigint>"""


def work(doi, abstract, at=1, kind="journal-article"):
    return (doi, kind, ["T"], abstract, [("A", "B")], ([[2020]],), (at,))


def test_missing_abstracts_come_from_the_best_other_record(spark):
    works = spark.createDataFrame(
        [
            work("10.1/a", None),
            work("10.1/A ", "old heat", at=1),  # the same paper in other spelling
            work("10.1/a", "new heat b", at=5, kind="posted-content"),
            work("10.1/a", "new heat a", at=5, kind="dataset"),
            work("10.1/a", "heat at no time", at=None, kind="dataset"),
            work("10.1/b", None),
            work("10.1/b", None),
            work("10.1/c", ""),  # an empty abstract is one
            work("10.1/d", None),  # nobody has its abstract
            work(None, None),
            work("", None),
            work("10.1/e", None),  # its latest abstract lacks the keyword
            work("10.1/e", "cold", at=9, kind="dataset"),
            work("10.1/e", "heat", at=2, kind="dataset"),
        ],
        WORKS,
    )
    export = spark.createDataFrame(
        [
            ("k2", "https://doi.org/10.1/B", "exported heat 2"),
            ("k1", "doi:10.1/b", "exported heat 1"),
            ("k0", "10.1/b", None),
            ("k3", "10.1/a", "exported heat"),
            ("k4", "10.1/c", "exported heat"),
            ("k5", "", "exported heat"),
            ("k6", None, "exported heat"),
        ],
        "key string, doi string, abstract_note string",
    )
    got = completed_corpus(works, export, ["heat"]).select("doi", "abstract", "abstract_source").collect()
    assert sorted(map(tuple, got)) == [
        ("10.1/A ", "old heat", "own"),
        ("10.1/a", "new heat a", "works"),
        ("10.1/b", "exported heat 1", "export"),
        ("10.1/b", "exported heat 1", "export"),
    ]
    assert completed_corpus(works.limit(0), export.limit(0), ["heat"]).isEmpty()


def test_full_texts_reveal_papers_without_a_matching_abstract(spark):
    works = spark.createDataFrame(
        [
            work("10.1/a", None),
            work("10.1/b", "no keyword"),
            work("10.1/b", None),
            work("10.1/c", "heat"),  # in the corpus already
            work("10.1/c", None),
            work("10.1/d", None, kind="dataset"),
            work("10.1/e", None),
            work(None, None),
        ],
        WORKS,
    )
    ids = {r.doi: r.uuid for r in works.selectExpr("doi", "left(sha2(doi, 256), 10) AS uuid").collect()}
    texts = [(f"/x/{ids[doi]}.pdf", "<p>HEAT</p>") for doi in ("10.1/a", "10.1/b", "10.1/b", "10.1/c", "10.1/d")]
    texts += [(f"/x/{ids['10.1/e']}.PDF", "heat"), (f"/x/{ids['10.1/e']}.pdf", None), (f"/x/{ids['10.1/a']}.pdf", "cold")]
    got = missed_papers(works, spark.createDataFrame(texts, "path string, html string"), ["heat"]).collect()
    assert sorted(map(tuple, got)) == [("10.1/a", ids["10.1/a"], 1, False), ("10.1/b", ids["10.1/b"], 2, True)]
