import os

import pytest

from row_checks import assert_same_rows, duck, spark_rows
from scholarflow.plans import corpus as corpus_plans
from scholarflow.plans.sql import expected_sql
from scholarflow.plans.works import ingest
from scholarflow.sources.tables import read_works


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_build_corpus_matches_its_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    got = corpus_plans.build_corpus(spark, tables)
    want = duck(tables, expected_sql("build_corpus"))
    assert len(want) > 0
    assert_same_rows(got, want)
    assert spark.table("papers").count() == len(want)


def test_each_named_corpus_is_stored_as_its_own_table(spark, sf01):
    combined = corpus_plans.build_corpora_from_specs(spark, sf01)
    counts = {r.corpus_name: r["count"] for r in combined.groupBy("corpus_name").count().collect()}
    specs = corpus_plans.corpus_specs(spark, sf01)
    for name, keywords in specs:
        table = spark.table(name)
        assert table.columns == ["uuid", "doi", "title", "first_author", "year", "abstract"]
        assert table.count() == counts.get(name, 0)
        alone = corpus_plans.corpus(spark, sf01, keywords)
        assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, alone.collect()), key=repr)


def test_adding_a_keyword_never_adds_rows(spark, sf01):
    base = corpus_plans.corpus(spark, sf01, ["heat"]).count()
    narrower = corpus_plans.corpus(spark, sf01, ["heat", "mortality"]).count()
    assert narrower <= base
    assert corpus_plans.corpus(spark, sf01, []).count() >= base


def test_a_table_can_be_replaced_by_a_result_that_reads_it(spark):
    from scholarflow.sinks.tables import replace_table

    replace_table(spark.range(10).withColumnRenamed("id", "n"), "self_replace")
    replaced = replace_table(spark.table("self_replace").filter("n % 2 = 0"), "self_replace")
    assert sorted(r.n for r in replaced.collect()) == [0, 2, 4, 6, 8]


def test_results_stay_readable_when_their_table_is_stored_again(spark):
    from scholarflow.sinks.tables import replace_table, table_properties

    first = replace_table(spark.range(3).toDF("n"), "stored_again", {"made_by": "it's one"})
    second = replace_table(spark.range(5).toDF("n"), "stored_again", {"made_by": "it's one"})
    third = replace_table(spark.range(7).toDF("other"), "stored_again", {"made_by": "two"})
    assert (first.count(), second.count(), third.count()) == (3, 5, 7)
    assert spark.table("stored_again").columns == ["other"]
    assert table_properties(spark, "stored_again")["made_by"] == "two"


def test_a_table_can_be_stored_again_when_the_catalog_forgot_it(spark):
    """As from a new session over the same warehouse, or after a stop midway."""
    from scholarflow.sinks.tables import replace_table

    first = replace_table(spark.range(3).toDF("n"), "forgotten").inputFiles()
    spark.sql("DROP TABLE forgotten")
    assert replace_table(spark.range(5).toDF("n"), "forgotten").count() == 5
    # Results of the first version may still be read, so its files stay until the program ends.
    assert all(os.path.exists(f.removeprefix("file:")) for f in first)


def test_specs_are_read_in_groups(spark, sf01, monkeypatch):
    specs = corpus_plans.corpus_specs(spark, sf01)
    whole = corpus_plans.named_corpora(spark, sf01, specs).count()
    monkeypatch.setattr(corpus_plans, "SPECS_PER_SCAN", 2)
    assert corpus_plans.named_corpora(spark, sf01, specs).count() == whole


def test_names_that_look_like_numbers_and_specs_without_matches(spark, sf01, monkeypatch):
    from scholarflow.sinks.tables import table_identifier

    specs = [("007", ["heat"]), ("no match", ["xyzzy"])]
    monkeypatch.setattr(corpus_plans, "corpus_specs", lambda *_: specs)
    got = corpus_plans.build_corpora_from_specs(spark, sf01)
    assert {r.corpus_name for r in got.select("corpus_name").distinct().collect()} == {"007"}
    assert spark.table(table_identifier("no match")).count() == 0
    monkeypatch.setattr(corpus_plans, "corpus_specs", lambda *_: specs[1:])
    assert corpus_plans.build_corpora_from_specs(spark, sf01).count() == 0


@pytest.mark.parametrize("wide_authors", [False, True])
def test_corpus_of_an_ingested_folder_equals_that_of_the_raw_works(spark, sf01, scratch, wide_authors):
    works_dir = f"{scratch}/corpus-works-{wide_authors}"
    ingest(spark, read_works(spark, sf01), works_dir, wide_authors=wide_authors)
    got = corpus_plans.build_corpus_from_ingest(spark, works_dir, table_name="ingested_papers")
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(corpus_plans.corpus(spark, sf01)), key=repr)
