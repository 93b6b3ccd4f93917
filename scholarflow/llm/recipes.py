"""Exact duplicates by chunk recipes, in DataFrame operations alone.

Texts are equal when they are identical without their white space. Each is
cut where its content says so: after the first sentence end past 256
characters, or at 2,048. Equal chunks get one identifier, the place of their
first occurrence, and a document becomes the ordered list of its chunks'
identifiers: its recipe. Documents are equal exactly when their recipes are,
so grouping moves a few numbers for each document and never its text.
A chunk's content is verified by its SHA-256 digest, not by a short hash.

Cases: null, empty and all-white texts are equal to each other, with an empty
recipe; ties in length go to the smallest doc_id (a null id comes last);
repeated rows count as rows of their group, and rows that also share the kept
row's id are all marked kept; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.llm.common import id_and_text, saved

_WHITE = " \t\n\x0b\f\r"
#: A chunk: up to the first sentence end after 256 characters, else 2,048.
_CHUNK = r"(?s).{256,2047}?[.!?\x{3002}]|.{1,2048}"


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row_id, doc_id, n_chars, text_sha256, recipe) for every row; recipe
    lists the identifiers of the text's chunks in order."""
    norm = F.translate("text", _WHITE, "")
    cut = saved(
        id_and_text(docs, id_col, text_col)
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), norm.alias("norm"))
        .select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "n_chars",
            F.sha2("norm", 256).alias("text_sha256"),
            F.transform(
                F.regexp_extract_all("norm", F.lit(_CHUNK), F.lit(0)), lambda c: F.unhex(F.sha2(c, 256))
            ).alias("chunks"),
        ),
        "recipes",
    )
    pieces = cut.select("row_id", F.posexplode("chunks").alias("pos", "digest"))
    place = F.col("row_id").cast("decimal(38,0)") * F.lit(1 << 31) + F.col("pos")
    known = pieces.groupBy("digest").agg(F.min(place).alias("chunk_id"))
    recipes = (
        pieces.join(known, "digest")
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "chunk_id"))).getField("chunk_id").alias("recipe"))
    )
    return cut.drop("chunks").join(recipes, "row_id", "left").withColumn(
        "recipe", F.coalesce("recipe", F.array().cast("array<decimal(38,0)>"))
    )


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row: of
    equal texts the longest original stays, then the smallest doc_id."""
    rows = saved(chunk_recipes(docs, id_col, text_col), "recipes")
    longest = rows.groupBy("recipe", "n_chars").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")
    )
    groups = longest.groupBy("recipe").agg(
        F.max_by("first_id", "n_chars").alias("keep_id"), F.sum("n").alias("group_size")
    )
    return rows.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
