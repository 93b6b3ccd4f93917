from pyspark.sql import functions as F

from scholarflow.functions.records import (
    affiliation_names,
    export_doi,
    family_given,
    first_element,
    numeric_id,
    paper_id,
    publication_year,
    shard_number,
)
from scholarflow.functions.text import clean_abstract, matches_all
from scholarflow.operators.reports import topic_label


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first().r


def test_paper_id_is_case_sensitive_sha256_prefix(spark):
    assert _one(spark, paper_id, "10.5555/a1", "string") == "be5ab312c7"
    assert _one(spark, paper_id, "10.5555/A1", "string") == "a56780281e"
    assert _one(spark, paper_id, None, "string") is None
    assert _one(spark, numeric_id, "10.5555/a1", "string") == int("be5ab312c7", 16) * 16**5 + int(
        __import__("hashlib").sha256(b"10.5555/a1").hexdigest()[10:15], 16
    )


def test_clean_abstract_cases(spark):
    cases = [
        ("<jats:title>Abstract</jats:title><jats:p>Heat and\nmortality.</jats:p>", "Heat and mortality."),
        ("Abstraction of abstract art", "ion of abstract art"),
        ("<p>One.</p><p>Two.</p>", "One.Two."),
        ("p < 0.05 and n > 30", "p  30"),
        ("   a &amp; b\t ", "a &amp; b\t"),
        ("<p>Abstract</p>", ""),
        ("  text  ", "text"),
        (None, None),
    ]
    for raw, want in cases:
        assert _one(spark, clean_abstract, raw, "string") == want, raw


def test_year_first_element_and_names(spark):
    ddl = "struct<date_parts: array<array<int>>>"
    assert _one(spark, publication_year, {"date_parts": [[2020, 5]]}, ddl) == 2020
    assert _one(spark, publication_year, {"date_parts": [[None]]}, ddl) is None
    assert _one(spark, publication_year, {"date_parts": [[]]}, ddl) is None
    assert _one(spark, publication_year, None, ddl) is None
    assert _one(spark, first_element, ["A", "B"], "array<string>") == "A"
    assert _one(spark, first_element, [], "array<string>") is None
    df = spark.createDataFrame([("Example", None), ("Example", "Ada")], "f string, g string")
    assert [r.n for r in df.select(family_given("f", "g").alias("n")).collect()] == [None, "Example, Ada"]


def test_affiliation_names(spark):
    ddl = "array<struct<name: string>>"
    assert _one(spark, affiliation_names, [], ddl) is None
    assert _one(spark, affiliation_names, None, ddl) is None
    assert _one(spark, affiliation_names, [{"name": None}], ddl) == []
    assert _one(spark, affiliation_names, [{"name": "U"}, {"name": None}, {"name": "V"}], ddl) == ["U", "V"]


def test_keyword_matching(spark):
    df = spark.createDataFrame(
        [("Température et santé",), ("<jats:p>x</jats:p>",), ("O'Brien on heat\nwaves",), (None,)], "t string"
    )
    def got(kws):
        return [r.m for r in df.select(matches_all("t", kws).alias("m")).collect()]

    assert got(["TEMPÉRATURE"]) == [True, False, False, None]
    assert got(["jats"]) == [False, True, False, None]
    assert got(["o'brien"]) == [False, False, True, None]
    assert got(["heat.waves"]) == [False, False, True, None]
    assert got([]) == [True, True, True, True]


def test_topics_doi_export_and_shards(spark):
    titles = spark.createDataFrame([("urban heat codes now",), ("Urban heat",), ("wildfire",), (None,)], "t string")
    assert [r.x for r in titles.select(topic_label("t").alias("x")).collect()] == ["heat_codes", "other", "other", "other"]
    dois = spark.createDataFrame([(" doi:10.5555/AB ",), ("HTTPS://doi.example.org/10.5555/Ab",), (None,)], "d string")
    assert [r.x for r in dois.select(export_doi("d").alias("x")).collect()] == ["10.5555/ab", "10.5555/ab", None]
    assert _one(spark, shard_number, "12.json.gz", "string") == 12


def test_ordering_helpers(spark):
    from scholarflow.functions.records import first_authors
    from scholarflow.operators.ordering import sort_results, top_k, union_by_name

    df = spark.createDataFrame([(1, "b"), (None, "a"), (3, "c"), (1, "a")], "n int, s string")
    assert [tuple(r) for r in sort_results(df, "n", tiebreak=("s",)).collect()] == [(1, "a"), (1, "b"), (3, "c"), (None, "a")]
    assert [tuple(r) for r in sort_results(df, "n", descending=True, tiebreak=("s",)).collect()] == [(3, "c"), (1, "a"), (1, "b"), (None, "a")]
    assert [tuple(r) for r in top_k(df, 2, "n", tiebreak=("s",)).collect()] == [(3, "c"), (1, "a")]
    other = spark.createDataFrame([("x", 9.5)], "s string, f double")
    both = union_by_name(df, other)
    assert both.columns == ["n", "s", "f"] and both.count() == 5
    authors = spark.createDataFrame([([str(i) for i in range(6)],), ([],)], "a array<string>")
    assert [r.x for r in authors.select(first_authors("a").alias("x")).collect()] == [["0", "1", "2", "3"], []]


def test_shard_number_of_odd_names(spark):
    df = spark.createDataFrame([("12.json.gz",), ("notes.json.gz",), ("007.json.gz",)], "s string")
    assert [r.n for r in df.select(shard_number("s").alias("n")).collect()] == [12, None, 7]
