"""Map, cluster and approximate-search jobs over stored paper vectors."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.functions.records import paper_id
from scholarflow.functions.text import matches_all
from scholarflow.operators import ann, maps, vectors
from scholarflow.operators.corpus import DEFAULT_KEYWORDS, eligible_article
from scholarflow.operators.reports import topic_label
from scholarflow.operators.search import TOP_K, top_hits
from scholarflow.operators.words import telling_words
from scholarflow.plans.corpus import corpus
from scholarflow.plans.search import DEFAULT_QUESTION_ID, corpus_points, stored_question_vector
from scholarflow.sinks.storage import materialize, stable_state_dir
from scholarflow.sinks.tables import replace_table
from scholarflow.sources.files import list_files
from scholarflow.sources.tables import read_table, read_works, table_path

# Written into an index's folder last; Spark's readers pass over such names.
_COMPLETE = "_complete"


def map_papers_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedded corpus paper placed on the plane of its two leading principal axes."""
    return maps.project_2d(corpus_points(spark, tables_dir))


def cluster_abstracts(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Embedded corpus papers grouped into k clusters of similar abstracts."""
    return maps.kmeans_clusters(corpus_points(spark, tables_dir), k=k)


def topic_map(spark: SparkSession, tables_dir: str, question_id: int = DEFAULT_QUESTION_ID, k: int = TOP_K) -> DataFrame:
    """Both corpora on one shared 2-D map, with source, title, topic and a top-hit flag."""
    # The corpus is read three times (points, titles, top hits): written once.
    papers = materialize(corpus(spark, tables_dir), "topic_map_corpus")
    paper_titles = papers.groupBy(F.col("uuid").alias("id")).agg(F.min("title").alias("title"))
    paper_points = corpus_points(spark, tables_dir, papers).join(paper_titles, "id").select(
        F.lit("papers").alias("source"), F.col("id").alias("uuid"), "title", "embeddings"
    )
    export = read_table(spark, tables_dir, "external_papers").select(F.col("key").alias("id"), "title")
    csv_points = (
        vectors.ok_vectors(read_table(spark, tables_dir, "csv_vectors"))
        .join(export, "id")
        .select(F.lit("csv").alias("source"), F.col("id").alias("uuid"), "title", "embeddings")
    )
    points = paper_points.unionByName(csv_points)
    coords = maps.project_2d(points, id_col=["source", "uuid"])
    question = stored_question_vector(spark, tables_dir, question_id)
    hits = top_hits(papers, read_table(spark, tables_dir, "paper_vectors"), question, k)
    # At most k hit ids, broadcast.
    flagged = F.broadcast(hits.select("uuid", F.lit(True).alias("_hit")))
    return (
        points.select("source", "uuid", "title")
        .join(coords, ["source", "uuid"])
        .join(flagged, "uuid", "left")
        .select(
            "source",
            "uuid",
            "title",
            topic_label("title").alias("topic"),
            "x",
            "y",
            ((F.col("source") == "papers") & F.col("_hit").isNotNull()).alias("top_hit"),
        )
    )


def vector_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search index of the corpus papers' vectors.

    It is kept in shared storage, and later searches read it for as long as the
    files it was made from stay as they are.
    """
    sources = [table_path(tables_dir, name) for name in ("works_raw", "paper_vectors")]
    files = list_files(spark, sources[0]).unionByName(list_files(spark, sources[1]))
    version = files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)"))).first()[0]
    path = stable_state_dir(spark, "vector_index", *sources, str(version))
    try:
        spark.read.parquet(f"{path}/{_COMPLETE}")
    except AnalysisException:
        uuids = corpus(spark, tables_dir).select(F.col("uuid").alias("id")).filter(F.col("id").isNotNull()).distinct()
        papers = (
            vectors.searchable_vectors(read_table(spark, tables_dir, "paper_vectors"))
            .join(uuids, "id", "left_semi")
            .select(F.col("id").alias("uuid"), "embeddings")
        )
        ann.build_index(papers, vectors.STORED_DIM).write.mode("overwrite").parquet(path)
        spark.range(1).write.parquet(f"{path}/{_COMPLETE}")
    return spark.read.schema("uuid string, code array<tinyint>, embeddings array<float>").parquet(path)


def approx_semantic_search(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Top-k corpus papers for every question, found by the index's compact codes."""
    questions = read_table(spark, tables_dir, "questions")
    return ann.approx_top_hits(vector_index(spark, tables_dir), questions, k, vectors.STORED_DIM)


TOPICS_TABLE = "paper_topics"


def topic_report(spark: SparkSession, tables_dir: str, k: int = 8, table_name: str = TOPICS_TABLE) -> DataFrame:
    """The topics of the corpus: each cluster's size, most central paper and telling words.

    The clusters are those of similar abstracts. Each paper's cluster is stored
    as table `table_name`, and the report describes that table.
    """
    points = materialize(corpus_points(spark, tables_dir), "topic_points")
    members = replace_table(maps.kmeans_clusters(points, k=k), table_name)
    works = read_works(spark, tables_dir)
    texts = works.where(eligible_article(works) & matches_all("abstract", DEFAULT_KEYWORDS)).select(
        paper_id("doi").alias("id"), F.col("abstract").alias("text")
    )
    titles = corpus(spark, tables_dir).groupBy(F.col("uuid").alias("central")).agg(F.min("title").alias("title"))
    return (
        maps.central_members(members.join(points, "id"), vectors.STORED_DIM)
        .join(titles, "central")
        .join(telling_words(members, texts), "cluster", "left")
        .select(
            "cluster",
            "papers",
            F.col("central").alias("central_uuid"),
            "title",
            F.coalesce("words", F.array().cast("array<string>")).alias("words"),
        )
    )
