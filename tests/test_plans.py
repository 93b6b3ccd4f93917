"""Shapes of the physical plans that matter for scale."""

import contextlib
import io

from pyspark.sql import functions as F

from scholarflow.functions.records import affiliation_names, family_given, first_element, numeric_id, paper_id, publication_year
from scholarflow.functions.text import clean_abstract
from scholarflow.functions.vectors import cosine_similarity
from scholarflow.operators import reports
from scholarflow.operators.authors import widen_authors
from scholarflow.operators.corpus import select_corpus
from scholarflow.operators.search import best_per_paper
from scholarflow.operators.works import flatten_works


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_corpus_and_ingest_projections_are_narrow(spark, sf01):
    works = spark.read.parquet(f"{sf01}/works_raw.parquet")
    for df in (select_corpus(works), widen_authors(flatten_works(works)), flatten_works(works)):
        text = plan(df)
        assert "Exchange" not in text
        assert "* Project" in text or "codegen id" in text


def test_corpus_scan_pushes_filters_and_prunes_columns(spark, sf01):
    text = plan(select_corpus(spark.read.parquet(f"{sf01}/works_raw.parquet")))
    assert "PushedFilters: [IsNotNull(type), IsNotNull(author), EqualTo(type,journal-article), IsNotNull(abstract)]" in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("url", "publisher", "link", "created", "journal_issue", "affiliation"):
        assert unused not in read_schema


def test_column_functions_stay_in_the_jvm(spark, sf01):
    works = spark.read.parquet(f"{sf01}/works_raw.parquet")
    df = works.select(
        paper_id("doi"),
        numeric_id("doi"),
        first_element("title"),
        publication_year("published"),
        clean_abstract("abstract"),
        family_given(F.get("author", 0).family, F.get("author", 0).given),
        affiliation_names(F.get("author", 0).affiliation),
    )
    text = plan(df)
    assert "EvalPython" not in text and "Exchange" not in text


def test_top_k_is_take_ordered(spark, sf01):
    papers = select_corpus(spark.read.parquet(f"{sf01}/works_raw.parquet"))
    vectors = spark.read.parquet(f"{sf01}/paper_vectors.parquet")
    best = best_per_paper(papers, vectors, [1.0] * 32)
    text = plan(best.orderBy(F.desc_nulls_last("cos_sim"), "uuid").limit(30))
    assert "TakeOrderedAndProject" in text


def test_counts_combine_before_the_shuffle(spark, sf01):
    text = plan(reports.count_by_affiliation(spark.read.parquet(f"{sf01}/works_raw.parquet")))
    assert "partial_count" in text


def test_results_do_not_depend_on_partitioning(spark, sf01):
    works = spark.read.parquet(f"{sf01}/works_raw.parquet")
    one = sorted(map(tuple, reports.affiliation_year_counts(works.coalesce(1)).collect()))
    many = sorted(map(tuple, reports.affiliation_year_counts(works.repartition(11)).collect()))
    assert one == many
    a = sorted(map(tuple, select_corpus(works.repartition(5)).collect()), key=repr)
    b = sorted(map(tuple, select_corpus(works).collect()), key=repr)
    assert a == b


def test_array_cosine_has_no_python(spark):
    df = spark.createDataFrame([([1.0, 2.0], [2.0, 1.0])], "a array<float>, b array<float>")
    assert "EvalPython" not in plan(df.select(cosine_similarity("a", "b")))
