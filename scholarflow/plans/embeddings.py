"""Embedding jobs: encode abstracts, questions and sections into vector tables.

Each job keeps only the rows to encode, encodes them with the named encoder
in Arrow batches, checks every vector's length, and stores the vectors as a
table that records the encoder's name and length.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarflow.encoders import DEFAULT_ENCODER, TextEncoder, check_compatible, get_encoder
from scholarflow.encoders.store import with_text_vectors
from scholarflow.functions.records import paper_id
from scholarflow.functions.vectors import cosine_to_constant_batched
from scholarflow.functions.text import clean_abstract
from scholarflow.operators import imports, sections
from scholarflow.operators.partitioning import spread_if_narrow
from scholarflow.operators.search import top_hits
from scholarflow.plans.corpus import (
    DEFAULT_CORPUS_TABLE,
    DEFAULT_IMPORT_TABLE,
    build_corpora_from_specs,
    corpus,
    corpus_specs,
)
from scholarflow.sinks.storage import materialize
from scholarflow.sinks.tables import replace_table, replace_tables, table_identifier, table_properties
from scholarflow.sources.tables import read_table, read_works

# Name under which the encoder is callable from SQL.
SQL_FUNCTION = "embed_qa"


def vectors_table_name(table: str) -> str:
    return f"{table}_embed_abstracts"


def embed_rows(
    rows: DataFrame, encoder: TextEncoder, id_column: str = "uuid", text_column: str = "abstract", keys=None
) -> DataFrame:
    """`(id, embeddings)` for every row with a non-null text (or `keys` + embeddings)."""
    # Encoding costs far more per row than moving the row: one task per core at least.
    keep = spread_if_narrow(rows.filter(F.col(text_column).isNotNull()))
    key_cols = list(keys) if keys else [F.col(id_column).alias("id")]
    return keep.select(*key_cols, encoder.encode(text_column).alias("embeddings"))


def store_vectors(vectors: DataFrame, table: str, encoder: TextEncoder) -> DataFrame:
    return replace_table(vectors, table, properties=encoder.properties())


def embed_corpus(
    spark: SparkSession,
    tables_dir: str,
    encoder_name: str = DEFAULT_ENCODER,
    corpus_name: str = DEFAULT_CORPUS_TABLE,
    id_column: str = "uuid",
    text_column: str = "abstract",
) -> DataFrame:
    """Encode every text of a corpus and store '<corpus>_embed_abstracts'.

    The default corpus is selected from the works; any other name is a stored
    table, with its own id and text columns.
    """
    encoder = get_encoder(encoder_name)
    if corpus_name == DEFAULT_CORPUS_TABLE:
        rows = corpus(spark, tables_dir)
    else:
        rows = spark.table(table_identifier(corpus_name))
    vectors = embed_rows(rows, encoder, id_column, text_column)
    return store_vectors(vectors, vectors_table_name(corpus_name), encoder)


def embed_named_corpora(spark: SparkSession, tables_dir: str, encoder_name: str = DEFAULT_ENCODER) -> DataFrame:
    """Encode every named corpus and store '<corpus>_embed_abstracts' for each.

    One vector per corpus row. A text that several corpora share, or that an
    earlier run has encoded, is not encoded again.
    """
    build_corpora_from_specs(spark, tables_dir)
    return embed_stored_corpora(spark, [name for name, _ in corpus_specs(spark, tables_dir)], get_encoder(encoder_name))


def embed_stored_corpora(spark: SparkSession, names: Iterable[str], encoder: TextEncoder) -> DataFrame:
    """`(corpus_name, id, embeddings)` of the corpus tables called `names`, each
    also stored as a vectors table."""
    names = list(dict.fromkeys(names))
    if not names:
        return spark.createDataFrame([], "corpus_name string, id string, embeddings array<float>")
    tables = [
        spark.table(table_identifier(name)).select(F.lit(name).alias("corpus_name"), F.col("uuid").alias("id"), "abstract")
        for name in names
    ]
    vectors = with_text_vectors(reduce(DataFrame.unionByName, tables), encoder)
    # Few files for each corpus, and several tasks for a large one.
    balanced = vectors.hint("rebalance", F.col("corpus_name"))
    return replace_tables(balanced, "corpus_name", names, vectors_table_name, encoder.properties())


def embed_csv_corpus(
    spark: SparkSession,
    tables_dir: str,
    encoder_name: str = DEFAULT_ENCODER,
    table_name: str = DEFAULT_IMPORT_TABLE,
) -> DataFrame:
    """Encode the imported paper list's abstracts as exported and store its vectors table."""
    encoder = get_encoder(encoder_name)
    imported = imports.import_corpus(read_table(spark, tables_dir, "external_papers"))
    return store_vectors(embed_rows(imported, encoder), vectors_table_name(table_name), encoder)


def embed_questions(
    spark: SparkSession,
    tables_dir: str,
    encoder_name: str = DEFAULT_ENCODER,
    sql_name: str = SQL_FUNCTION,
    vectors_table: str | None = vectors_table_name(DEFAULT_CORPUS_TABLE),
) -> DataFrame:
    """Encode every question's text with the encoder registered as a SQL function.

    When the paper vectors the questions will be compared with are stored
    (`vectors_table`), a different encoder or vector length is refused.
    """
    encoder = get_encoder(encoder_name)
    if vectors_table and spark.catalog.tableExists(vectors_table):
        ensure_same_encoder(spark, vectors_table, encoder)
    encoder.register(spark, sql_name)
    questions = read_table(spark, tables_dir, "questions")
    return questions.select("question_id", F.call_function(sql_name, F.col("text")).alias("embedding"))


def embed_all_abstracts(
    spark: SparkSession, tables_dir: str, encoder_name: str = DEFAULT_ENCODER, table_name: str = "works"
) -> DataFrame:
    """Encode the cleaned abstract of every work once, one vector per paper id.

    Works are reduced to one abstract per paper id before encoding, so
    repeated deposits are encoded once.
    """
    encoder = get_encoder(encoder_name)
    works = read_works(spark, tables_dir).filter(F.col("doi").isNotNull() & F.col("abstract").isNotNull())
    # One raw abstract per paper id first, combined before the shuffle, so a
    # DOI that is deposited very often costs one row for each task.
    raw = works.groupBy(paper_id("doi").alias("uuid")).agg(F.min("abstract").alias("raw"))
    texts = raw.select(F.col("uuid").alias("id"), clean_abstract("raw").alias("abstract"))
    vectors = texts.filter(F.col("abstract").isNotNull()).select("id", encoder.encode("abstract").alias("embeddings"))
    return store_vectors(vectors, vectors_table_name(table_name), encoder)


def embed_sections(
    spark: SparkSession, tables_dir: str, encoder_name: str = DEFAULT_ENCODER, table_name: str = "fulltext_sections"
) -> DataFrame:
    """Encode every full-text section's text (tags removed), keyed by path and section."""
    encoder = get_encoder(encoder_name)
    return store_vectors(section_vectors(spark, tables_dir, encoder), f"{table_name}_embeddings", encoder)


def section_vectors(spark: SparkSession, tables_dir: str, encoder: TextEncoder) -> DataFrame:
    return embed_rows(section_texts(spark, tables_dir), encoder, text_column="text", keys=["path", "section_num"])


def section_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = sections.split_sections(read_table(spark, tables_dir, "fulltext_html"))
    return parts.select("path", "section_num", sections.section_text("html").alias("text"))


def ensure_same_encoder(spark: SparkSession, vectors_table: str, encoder: TextEncoder) -> None:
    """Refuse to search a vectors table with questions from another encoder."""
    check_compatible(table_properties(spark, vectors_table), encoder)


def with_stored_vectors(
    spark: SparkSession, rows: DataFrame, encoder: TextEncoder, vectors_table: str, text_column: str, keys: dict[str, str]
) -> DataFrame:
    """Vectors of `rows`: those stored in `vectors_table`, and new ones for rows it lacks.

    `keys` maps the table's key columns to those of `rows`. A table made by
    another encoder is refused; stored vectors of other rows are left out.
    """
    ensure_same_encoder(spark, vectors_table, encoder)
    stored = spark.table(table_identifier(vectors_table)).select(*keys, "embeddings")
    texts = rows.filter(F.col(text_column).isNotNull()).select(
        *[F.col(column).alias(key) for key, column in keys.items()], F.col(text_column).alias("_text")
    )
    missing = texts.join(stored, list(keys), "left_anti").select(*keys, encoder.encode("_text").alias("embeddings"))
    return stored.join(texts, list(keys), "left_semi").unionByName(missing)


def search_by_text(
    spark: SparkSession,
    tables_dir: str,
    question_id: int = 1000003,
    k: int = 30,
    encoder_name: str = DEFAULT_ENCODER,
    sql_name: str = SQL_FUNCTION,
    question: str | None = None,
    vectors_table: str | None = None,
) -> DataFrame:
    """Answer a question against the corpus, end to end with one encoder.

    The question is any sentence, or the text of a stored question by its id.
    It and the corpus abstracts are encoded by the same encoder; the k best
    distinct papers are returned with rank and metadata. With `vectors_table`,
    as `embed_corpus` stores it, only papers missing there are encoded. No
    stored table is replaced.
    """
    encoder = get_encoder(encoder_name)
    # Read twice (encoding, then ranking): written once first.
    papers = materialize(corpus(spark, tables_dir), "text_search_corpus")
    query = question_query(spark, tables_dir, encoder, sql_name, question_id, question)
    if vectors_table:
        vectors = with_stored_vectors(spark, papers, encoder, vectors_table, "abstract", {"id": "uuid"})
    else:
        vectors = materialize(embed_rows(papers, encoder), "text_search_vectors")
    return top_hits(papers, vectors, query, k=k, dim=encoder.dim)


def question_query(
    spark: SparkSession, tables_dir: str, encoder: TextEncoder, sql_name: str, question_id: int, question: str | None
) -> list[float]:
    """The vector of a sentence, or of a stored question's text, by the
    encoder's SQL function."""
    encoder.register(spark, sql_name)
    if question is not None:
        texts = spark.createDataFrame([(question,)], "text string")
    else:
        texts = read_table(spark, tables_dir, "questions").filter(F.col("question_id") == question_id)
    rows = texts.select(F.call_function(sql_name, F.col("text")).alias("embedding")).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"no single question with id {question_id}")
    return [float(x) for x in rows[0].embedding]


def search_sections(
    spark: SparkSession,
    tables_dir: str,
    question_id: int = 1000003,
    k: int = 30,
    encoder_name: str = DEFAULT_ENCODER,
    sql_name: str = SQL_FUNCTION,
    question: str | None = None,
    vectors_table: str | None = None,
) -> DataFrame:
    """The k full-text sections that best answer a sentence, or a stored
    question's text.

    Both are encoded by the same encoder and no stored table is replaced. With
    `vectors_table`, as `embed_sections` stores it, only sections missing there
    are encoded.
    Sections are ranked by cosine descending, ties by path and section number,
    as a take-ordered top-k.
    """
    encoder = get_encoder(encoder_name)
    query = question_query(spark, tables_dir, encoder, sql_name, question_id, question)
    if vectors_table:
        keys = {"path": "path", "section_num": "section_num"}
        vectors = with_stored_vectors(spark, section_texts(spark, tables_dir), encoder, vectors_table, "text", keys)
    else:
        vectors = section_vectors(spark, tables_dir, encoder)
    scored = vectors.select("path", "section_num", cosine_to_constant_batched("embeddings", query).alias("cos_sim"))
    top = scored.orderBy(F.desc_nulls_last("cos_sim"), "path", "section_num").limit(k)
    # k rows: only the documents they come from are split again for titles.
    docs = read_table(spark, tables_dir, "fulltext_html").join(F.broadcast(top.select("path").distinct()), "path", "left_semi")
    titles = sections.split_sections(docs).select("path", "section_num", "title")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("cos_sim"), "path", "section_num")))
    return (
        ranked.join(titles, ["path", "section_num"], "left")
        .select(F.col("rank").cast("int").alias("rank"), "path", "section_num", "title", "cos_sim")
        .orderBy("rank")
    )
