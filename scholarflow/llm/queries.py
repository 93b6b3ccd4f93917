"""The training-data operators over the tables of a folder.

Each function reads whole tables and returns one row for each of their rows, or for each
piece of them, with digests by which results can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.llm import (
    automata,
    bpe,
    extraction,
    packing,
    phrases,
    quality,
    recipes,
    rules,
    simhash,
    suffixes,
    whitening,
)
from scholarflow.llm.common import saved
from scholarflow.llm.tokens import Vocabulary
from scholarflow.sources.tables import read_table

#: Share of good quality that a document needs to count as good.
GOOD = 0.7


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The byte-level vocabulary in `folder`, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return Vocabulary.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return bpe.round_trip(read_table(spark, tables_dir, "documents"), vocabulary())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    texts = extraction.main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), vocabulary())


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of those with its text."""
    return recipes.exact_groups(read_table(spark, tables_dir, "documents"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur elsewhere."""
    found = suffixes.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words that occur elsewhere."""
    found = automata.remove_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(words, 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = simhash.near_groups(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document. Labels of a quarter of the
    documents, by a checksum of their id, are held out of training."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit(docs, labels.where(~held_out))
    return quality.score(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay: those of 50 words or more that don't mostly repeat
    themselves, and that the rules learned from the labels don't find bad."""
    counts = saved(rules.add_counts(read_table(spark, tables_dir, "documents")), "rules")
    learned = rules.fit(counts, read_table(spark, tables_dir, "labels"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & rules.verdict(learned)).alias("kept"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its eight leading components, a row for each.

    Entries are put on a grid of whole numbers first, so that counts and sums
    are exact. One too large for that grid counts as not finite. `deviation` is
    null where it is too large for a long.
    """
    stored = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    on_grid = F.transform(
        "embedding",
        lambda c: F.when(
            F.abs(c) < float(1 << 40), F.floor(c.cast("double") * 1024) + F.lit(100000).cast("long")
        ),
    )
    vectors = whitening.usable(stored.select("vec_id", on_grid.alias("x")), "x")
    model = whitening.fit(vectors, "x")
    error = whitening.identity_error(vectors, model, "x")
    sums = F.array(*(F.lit(int(s)).cast("long") for s in model.sums)).cast("array<bigint>")
    gaps = F.zip_with("x", sums, lambda x, s: x * F.lit(model.n).cast("long") - s)
    size = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap.cast("double") * gap)
    deviation = F.when(
        size < 9.2e18, F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap * gap)
    )
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (
        whitening.whiten(vectors, model, "x")
        .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("place")].alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
