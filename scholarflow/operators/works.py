"""Works records: header normalisation, flattening and field access.

Works reach the library in three layouts: raw dump items (nested `published`,
list-valued `title`), the flat works table written by ingest
(`published_date_parts`, string `title`, `year`), and flat works with wide
author columns (`given_1`, `family_1`, ...). `WorkFields` gives the same
Column for a field in any of them, so every operator accepts all three.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarflow.functions.records import (
    first_affiliation_name,
    first_element,
    publication_year,
    year_from_date_parts,
)


def standardize_name(name: str) -> str:
    """Header rule: every '.' and '-' becomes '_', then lower-case."""
    return name.replace(".", "_").replace("-", "_").lower()


def standardize_headers(df: DataFrame, func: Callable[[Column], Column] | None = None) -> DataFrame:
    """Rename columns by `standardize_name`, optionally applying `func` to each.

    Raises when two columns would get the same name.
    """
    names = [standardize_name(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"columns collide after renaming: {dupes}")
    if func is None:
        return df.toDF(*names)
    return df.select(*[func(F.col(f"`{old}`")).alias(new) for old, new in zip(df.columns, names)])


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Turn nested struct columns into one column per leaf, at any depth.

    A child is named by its parent's path joined with `sep`, after each name is
    standardised. Lists (including lists of structs) stay whole. A null parent
    gives null children. Columns keep their order.
    """

    def leaves(prefix: list[str], field: T.StructField, expr: Column):
        name = prefix + [standardize_name(field.name)]
        if isinstance(field.dataType, T.StructType):
            for child in field.dataType.fields:
                yield from leaves(name, child, expr.getField(child.name))
        else:
            yield expr.alias(sep.join(name))

    cols = []
    for field in df.schema.fields:
        cols.extend(leaves([], field, F.col(f"`{field.name}`")))
    return df.select(*cols)


class WorkFields:
    """Columns of a works DataFrame, whatever its layout."""

    def __init__(self, df: DataFrame):
        self.df = df
        self.schema = {f.name: f.dataType for f in df.schema.fields}

    def has(self, name: str) -> bool:
        return name in self.schema

    def _first_if_list(self, name: str) -> Column:
        if isinstance(self.schema.get(name), T.ArrayType):
            return first_element(name)
        return F.col(name)

    @property
    def title(self) -> Column:
        """First title entry, or the title as stored in flat works."""
        return self._first_if_list("title")

    @property
    def venue(self) -> Column:
        return self._first_if_list("container_title")

    @property
    def year(self) -> Column:
        if self.has("year"):
            # A year written by other tools may arrive as double (even NaN):
            # converted without failing the query.
            return F.col("year").try_cast("int")
        if self.has("published"):
            return publication_year("published")
        if self.has("published_date_parts"):
            return year_from_date_parts("published_date_parts")
        return F.lit(None).cast("int")

    def _first_author_field(self, field: str) -> Column:
        wide = f"{field}_1"
        if self.has(wide):
            return F.col(wide)
        return F.get(F.col("author"), 0).getField(field)

    @property
    def first_family(self) -> Column:
        return self._first_author_field("family")

    @property
    def first_given(self) -> Column:
        return self._first_author_field("given")

    @property
    def first_affiliation(self) -> Column:
        """First author's first non-null affiliation name."""
        if self.has("affiliation_1"):
            return F.get(F.col("affiliation_1"), 0)
        return first_affiliation_name(F.get(F.col("author"), 0).getField("affiliation"))

    @property
    def created_timestamp(self) -> Column:
        if self.has("created_timestamp"):
            return F.col("created_timestamp")
        return F.col("created").getField("timestamp")


# Column order of the flat works table.
WORKS_COLUMNS = (
    "doi",
    "title",
    "url",
    "published_date_parts",
    "created_date_parts",
    "created_date_time",
    "created_timestamp",
    "publisher",
    "is_referenced_by_count",
    "container_title",
    "reference_count",
    "type",
    "volume",
    "journal_issue_issue",
    "journal_issue_published_print_date_parts",
    "journal_issue_published_online_date_parts",
    "language",
    "author",
    "link",
    "abstract",
    "year",
)

# Columns that locate a record in its dump file; not part of the works table.
DUMP_POSITION_COLUMNS = ("shard", "item")


def flatten_works(items: DataFrame) -> DataFrame:
    """Raw dump items to the flat works table.

    One output row per input row; nothing is sorted, trimmed or de-duplicated.
    Nested objects become '_'-joined columns, `title` and `container_title`
    become their first entry (null for a null or empty list), and `year` is
    the first number of the first published date-parts entry. The dump
    position columns are dropped. A narrow projection: no shuffle.
    """
    body = items.drop(*[c for c in DUMP_POSITION_COLUMNS if c in items.columns])
    flat = flatten_structs(standardize_headers(body))
    fields = WorkFields(flat)
    out = []
    for name in flat.columns:
        if name in ("title", "container_title"):
            out.append(fields._first_if_list(name).alias(name))
        elif name != "year":
            out.append(F.col(name))
    out.append(fields.year.alias("year"))
    return flat.select(*out)
