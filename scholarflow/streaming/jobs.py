"""Streaming jobs: keep works, corpora, counts, vectors and work lists current.

Every job applies the same DataFrame operators as its batch counterpart to
a file stream, and writes through a checkpoint folder in shared storage:

- append jobs use the Parquet file sink, whose commit log makes each
  micro-batch visible exactly once, so a restart neither loses nor repeats
  rows;
- the running count keeps its state (one row per year) in the checkpoint
  and rewrites its small result table after each micro-batch; no watermark
  is set, so a late row still counts in its year.

The corpus and vectors jobs keep the catalog tables that searches read: once a
run has finished, the table is the folder that the stream appends to.

`start_*` functions return the running query (any trigger); the
`(spark, tables_dir)` jobs run until all present input is processed and
return the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from scholarflow.encoders import DEFAULT_ENCODER, get_encoder
from scholarflow.operators.corpus import JOURNAL_ARTICLE, select_corpus
from scholarflow.operators.fulltext import missing_fulltext, pdf_files
from scholarflow.operators.works import WORKS_COLUMNS, WorkFields, flatten_works
from scholarflow.plans.corpus import DEFAULT_CORPUS_TABLE, corpus
from scholarflow.plans.embeddings import vectors_table_name
from scholarflow.sinks.storage import stable_state_dir
from scholarflow.sinks.tables import register_table
from scholarflow.sources.dumps import ITEM_SCHEMA
from scholarflow.sources.tables import read_works, table_path
from scholarflow.streaming.sources import table_stream


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def append_to_folder(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once per row."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_ingest(items: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flatten arriving dump items and append them to the works folder."""
    flat = flatten_works(items)
    return append_to_folder(flat.select(*[c for c in WORKS_COLUMNS if c in flat.columns]), out_dir, checkpoint, trigger)


def start_corpus(items: DataFrame, out_dir: str, checkpoint: str, keywords=None, trigger: dict | None = None) -> StreamingQuery:
    """Test and shape arriving works as corpus rows; append them to the corpus folder."""
    rows = select_corpus(items) if keywords is None else select_corpus(items, keywords)
    return append_to_folder(rows, out_dir, checkpoint, trigger)


def start_year_counts(items: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running journal-article counts per year, rewritten after each micro-batch."""
    fields = WorkFields(items)
    counts = (
        items.filter(F.col("type") == JOURNAL_ARTICLE)
        .groupBy(fields.year.alias("year"))
        .agg(F.count(F.lit(1)).alias("works"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _trigger(writer, trigger).start()


def start_embeddings(
    items: DataFrame, out_dir: str, checkpoint: str, encoder_name: str = DEFAULT_ENCODER, trigger: dict | None = None
) -> StreamingQuery:
    """Encode arriving corpus rows' abstracts and append them to the vectors folder."""
    encoder = get_encoder(encoder_name)
    rows = select_corpus(items).filter(F.col("abstract").isNotNull())
    vectors = rows.select(F.col("uuid").alias("id"), encoder.encode("abstract").alias("embeddings"))
    return append_to_folder(vectors, out_dir, checkpoint, trigger)


def start_stored_files(listing: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the paper ids of arriving non-empty '.pdf' files to a folder."""
    stored = pdf_files(listing).filter(F.col("length") > 0).select(F.col("stem").alias("uuid"))
    return append_to_folder(stored, out_dir, checkpoint, trigger)


def _read_output(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The committed rows of an output folder; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(out_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _state(spark: SparkSession, job: str, tables_dir: str, table: str) -> tuple[str, str]:
    base = stable_state_dir(spark, job, table_path(tables_dir, table))
    return base + "/output", base + "/checkpoint"


def _schema_of(df: DataFrame):
    return df.select(*[c for c in WORKS_COLUMNS if c in df.columns]).schema


def stream_ingest_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw works as a stream into the flat works folder; return the folder."""
    out, cp = _state(spark, "stream_ingest_works", tables_dir, "works_raw")
    query = start_ingest(table_stream(spark, tables_dir, "works_raw", schema=ITEM_SCHEMA), out, cp)
    _finish(query)
    return _read_output(spark, out, _schema_of(flatten_works(read_works(spark, tables_dir))))


def stream_build_corpus(
    spark: SparkSession, tables_dir: str, table_name: str = DEFAULT_CORPUS_TABLE
) -> DataFrame:
    """Keep the default keyword corpus, table `table_name`, current from arriving works."""
    out, cp = _state(spark, "stream_build_corpus", tables_dir, "works_raw")
    _finish(start_corpus(table_stream(spark, tables_dir, "works_raw", schema=ITEM_SCHEMA), out, cp))
    return register_table(spark, table_name, out, schema=corpus(spark, tables_dir).schema)


def stream_count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running journal-article counts per publication year over arriving works."""
    out, cp = _state(spark, "stream_count_by_year", tables_dir, "works_raw")
    _finish(start_year_counts(table_stream(spark, tables_dir, "works_raw", schema=ITEM_SCHEMA), out, cp))
    return _read_output(spark, out, "year int, works bigint")


def stream_embed_corpus(
    spark: SparkSession,
    tables_dir: str,
    encoder_name: str = DEFAULT_ENCODER,
    table_name: str = vectors_table_name(DEFAULT_CORPUS_TABLE),
) -> DataFrame:
    """Encode corpus abstracts as corpus rows arrive; keep them in the vectors
    table `table_name`, which records the encoder."""
    out, cp = _state(spark, f"stream_embed_corpus_{encoder_name}", tables_dir, "works_raw")
    _finish(start_embeddings(table_stream(spark, tables_dir, "works_raw", schema=ITEM_SCHEMA), out, cp, encoder_name))
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("embeddings", T.ArrayType(T.FloatType()))])
    vectors = register_table(
        spark, table_name, out, schema=schema, properties=get_encoder(encoder_name).properties()
    )
    return vectors


def stream_missing_fulltext(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch work list, updated as full-text files land in the store."""
    out, cp = _state(spark, "stream_missing_fulltext", tables_dir, "fulltext_files")
    listing = table_stream(spark, tables_dir, "fulltext_files")
    _finish(start_stored_files(listing, out, cp))
    arrived = _read_output(spark, out, "uuid string").select("uuid", F.lit(1).cast("bigint").alias("length"))
    listing_so_far = arrived.select(F.concat(F.lit("/"), F.col("uuid"), F.lit(".pdf")).alias("path"), "length")
    return missing_fulltext(corpus(spark, tables_dir), listing_so_far)
