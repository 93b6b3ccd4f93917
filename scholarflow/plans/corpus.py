"""Corpus jobs: keyword corpora stored as named tables, and reports on them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarflow.functions.records import family_given, first_element, publication_year
from scholarflow.operators import changes, completion, hygiene, imports, overlap, screening, words
from scholarflow.operators.corpus import CORPUS_COLUMNS, DEFAULT_KEYWORDS, select_corpora, select_corpus
from scholarflow.operators.works import standardize_headers
from scholarflow.plans.works import read_ingested
from scholarflow.sinks.storage import materialize
from scholarflow.sinks.tables import replace_table, replace_tables, table_identifier
from scholarflow.sources.csv import read_csv_export
from scholarflow.sources.tables import read_table, read_works

DEFAULT_CORPUS_TABLE = "papers"


def corpus(spark: SparkSession, tables_dir: str, keywords: Iterable[str] | None = DEFAULT_KEYWORDS) -> DataFrame:
    """The keyword corpus of the works in `tables_dir`, not stored."""
    return select_corpus(read_works(spark, tables_dir), keywords)


def build_corpus(
    spark: SparkSession,
    tables_dir: str,
    keywords: Iterable[str] | None = DEFAULT_KEYWORDS,
    table_name: str = DEFAULT_CORPUS_TABLE,
) -> DataFrame:
    """Select the keyword corpus and store it as table `table_name`.

    Journal articles with an abstract and a first-author family name whose raw
    abstract matches every keyword, as `uuid, doi, title, first_author, year,
    abstract` (abstract cleaned). Returns the stored table.
    """
    return replace_table(corpus(spark, tables_dir, keywords), table_name)


def build_corpus_from_ingest(
    spark: SparkSession,
    works_dir: str,
    keywords: Iterable[str] | None = DEFAULT_KEYWORDS,
    table_name: str = DEFAULT_CORPUS_TABLE,
) -> DataFrame:
    """`build_corpus` over a works folder that ingest wrote, with or without wide authors."""
    return replace_table(select_corpus(read_ingested(spark, works_dir), keywords), table_name)


def corpus_year_counts(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Corpus papers per publication year: rows, and distinct paper ids."""
    return (
        corpus(spark, tables_dir, keywords)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("papers"), F.countDistinct("uuid").alias("distinct_papers"))
    )


def corpus_citation_leaders(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS, k: int = 30
) -> DataFrame:
    """Reading list: the k most cited corpus papers of each publication year.

    Citations, year, title and author come from the current record of each
    paper's DOI, so re-deposits count once. Records are reduced before the
    shuffle, and each task passes on only its own k best of a year.
    """
    works = read_works(spark, tables_dir)
    dois = corpus(spark, tables_dir, keywords).select("doi").where("doi IS NOT NULL").distinct()
    cited = F.col("is_referenced_by_count").cast("bigint")
    author = first_element("author")
    values = F.struct(
        publication_year("published").alias("year"),
        first_element("title").alias("title"),
        family_given(author.getField("family"), author.getField("given")).alias("first_author"),
        cited.alias("citations"),
    )
    records = works.select("doi", values.alias("now"), F.struct(hygiene.recency(works), cited).alias("at"))
    papers = records.join(dois, "doi", "left_semi").groupBy("doi").agg(F.max_by("now", "at").alias("now"))
    order = Window.partitionBy("year").orderBy(F.desc_nulls_last("citations"), "doi")
    return (
        papers.select("doi", "now.*")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("year", "rank", "doi", "title", "first_author", "citations")
    )


# Keyword sets tested in one scan: each adds a filter expression to the plan.
SPECS_PER_SCAN = 200

DEFAULT_IMPORT_TABLE = "csv_papers"


def corpus_specs(spark: SparkSession, tables_dir: str) -> list[tuple[str, list[str]]]:
    """Named keyword sets as (name, keywords), ordered by name; a small config table."""
    specs = read_table(spark, tables_dir, "corpus_specs")
    return [(r.corpus_name, list(r.keywords or [])) for r in specs.orderBy("corpus_name").collect()]


def named_corpora(spark: SparkSession, tables_dir: str, specs: list[tuple[str, list[str]]]) -> DataFrame:
    """Rows of every named corpus, tagged; one scan for each group of specs."""
    works = read_works(spark, tables_dir)
    groups = [specs[i : i + SPECS_PER_SCAN] for i in range(0, max(1, len(specs)), SPECS_PER_SCAN)]
    return reduce(DataFrame.unionByName, [select_corpora(works, group) for group in groups])


def build_corpora_from_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named corpus of corpus_specs in one scan, each stored as its own table.

    A corpus with no rows gets an empty table.
    """
    specs = corpus_specs(spark, tables_dir)
    tagged = named_corpora(spark, tables_dir, specs).select("corpus_name", *CORPUS_COLUMNS)
    return replace_tables(tagged, "corpus_name", [name for name, _ in specs])


def corpus_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct papers shared by each pair of named corpora."""
    specs = corpus_specs(spark, tables_dir)
    tagged = named_corpora(spark, tables_dir, specs)
    return overlap.corpus_overlap(tagged, [name for name, _ in specs])


# Up to this many ids are tested as a literal set in the filter; a longer
# list is joined as a table.
MAX_LITERAL_IDS = 10_000


def lookup_papers_by_id(spark: SparkSession, tables_dir: str, ids: Sequence[str]) -> DataFrame:
    """Corpus rows whose uuid is one of `ids` (exact, case-sensitive).

    A repeated id does not repeat rows; an id with several corpus rows
    returns all of them.
    """
    wanted = sorted(set(ids))
    papers = corpus(spark, tables_dir)
    if len(wanted) <= MAX_LITERAL_IDS:
        return papers.filter(F.col("uuid").isin(wanted))
    id_table = spark.createDataFrame([(i,) for i in wanted], "uuid string")
    return papers.join(id_table, "uuid", "left_semi").select(*CORPUS_COLUMNS)


def import_csv_corpus(
    spark: SparkSession,
    tables_dir: str,
    id_column: str = "key",
    text_column: str = "abstract_note",
    table_name: str = DEFAULT_IMPORT_TABLE,
) -> DataFrame:
    """The exported paper list as a corpus table (uuid, abstract renamed), stored."""
    export = read_table(spark, tables_dir, "external_papers")
    return replace_table(imports.import_corpus(export, id_column, text_column), table_name)


def import_csv_file(
    spark: SparkSession,
    path: str,
    id_column: str = "key",
    text_column: str = "abstract_note",
    table_name: str = DEFAULT_IMPORT_TABLE,
) -> DataFrame:
    """Read an exported CSV file and store it as a corpus table."""
    return replace_table(imports.import_corpus(read_csv_export(spark, path), id_column, text_column), table_name)


def combined_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword corpus and the imported paper list in one table, tagged by source."""
    imported = imports.import_corpus(read_table(spark, tables_dir, "external_papers"))
    return imports.combine_corpora(corpus(spark, tables_dir), imported)


def match_csv_to_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exported paper's normalised DOI and how many works rows share it."""
    return imports.match_to_works(read_table(spark, tables_dir, "external_papers"), read_works(spark, tables_dir))


def render_as_text(col: Column) -> Column:
    """Any value as its text form (lists and records included); null stays null."""
    return col.cast("string")


def apply_columns(
    spark: SparkSession, tables_dir: str, func: Callable[[Column], Column] = render_as_text
) -> DataFrame:
    """Raw works with normalised headers and `func` applied to every column.

    By default every column is rendered as text, ready for a flat export.
    """
    return standardize_headers(read_works(spark, tables_dir), func)


def current_corpus(
    spark: SparkSession, tables_dir: str, keywords: Iterable[str] | None = DEFAULT_KEYWORDS
) -> DataFrame:
    """The keyword corpus over the current record of each DOI.

    Re-deposits and exact repeats of a DOI count once, through its latest
    registered record; works without a DOI are kept as they are.
    """
    return select_corpus(hygiene.current_records(read_works(spark, tables_dir)), keywords)


def completed_corpus(
    spark: SparkSession, tables_dir: str, keywords: Iterable[str] | None = DEFAULT_KEYWORDS
) -> DataFrame:
    """The keyword corpus, with abstracts that the dump lacks filled in from other
    records of the same paper or from the exported list."""
    export = read_table(spark, tables_dir, "external_papers")
    return completion.completed_corpus(read_works(spark, tables_dir), export, keywords)


def screening_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword corpus and the exported list as one list of distinct papers."""
    return screening.screening_list(corpus(spark, tables_dir), read_table(spark, tables_dir, "external_papers"))


# Start of the period whose changes are listed when a caller names none.
DEFAULT_SINCE = "2024-01-01T00:00:00Z"

LIVING_CORPUS_TABLE = "living_papers"


def corpus_changes(
    spark: SparkSession,
    tables_dir: str,
    since: str = DEFAULT_SINCE,
    keywords: Iterable[str] | None = DEFAULT_KEYWORDS,
    table_name: str = LIVING_CORPUS_TABLE,
) -> DataFrame:
    """What entered, left or changed in the corpus by records registered from `since` on.

    Also brings the stored corpus `table_name`, one row per DOI, up to date by
    the papers in which it differs from the current state; a table that has
    them all is left as it is. Without such a table, the state before `since` is
    what the changes are applied to. The table points at its new files only when
    they are complete, so a stopped run is simply run again.
    """
    states = materialize(changes.corpus_states(read_works(spark, tables_dir), keywords, since), "corpus_states")
    old, new = (states.where(f"{state} IS NOT NULL").select(f"{state}.*") for state in ("old", "new"))
    stored = spark.catalog.tableExists(table_identifier(table_name))
    before = spark.table(table_identifier(table_name)) if stored else old
    missing = materialize(changes.differences(changes.paired(before, new)), "corpus_changes")
    if not stored or not missing.isEmpty():
        replace_table(changes.apply_changes(before, missing), table_name)
    return changes.differences(states)


def keyword_suggestions(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """The words of the keyword corpus, as candidates for a better keyword set."""
    return words.keyword_suggestions(read_works(spark, tables_dir), keywords)


def keyword_set_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many papers of the exported list each named keyword set finds."""
    return overlap.keyword_set_recall(
        read_works(spark, tables_dir), read_table(spark, tables_dir, "external_papers"), corpus_specs(spark, tables_dir)
    )
