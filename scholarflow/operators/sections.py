"""Splitting parsed full texts (HTML) into ordered, nested sections.

A heading is an element `<hN ...>...</hN>` with N from 1 to 6, tag names in
either case, attributes allowed. Each heading opens a section that runs to
the next heading of the same or a higher rank (lower or equal N), so a
section's HTML includes its subsections. Text before the first heading
belongs to no section.

Everything runs as array expressions on one row per document: the document
is cut at its headings with `split`, the headings are listed with
`regexp_extract_all`, and each section is a slice of the pieces. Work per
document grows with its headings squared, which stays small; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarflow.functions.text import strip_whitespace
from scholarflow.operators.partitioning import spread_if_narrow

# A heading element; group 1 is the level, group 2 the inner HTML.
HEADING = r"(?is)<h([1-6])(?:\s[^>]*)?>(.*?)</h\1\s*>"

_INNER_TAG = r"<[^>]*>"


def split_sections(docs: DataFrame, key: str = "path", html: str = "html") -> DataFrame:
    """One row per heading: key, section_num, level, title, html.

    section_num counts headings from 1 in document order; title is the
    heading's text with tags removed and white space trimmed; html runs from
    the heading's '<' to the next heading of equal or higher rank, or the end.
    """
    pattern = F.lit(HEADING)
    doc = spread_if_narrow(docs.filter(F.col(html).isNotNull())).select(
        key,
        F.regexp_extract_all(F.col(html), pattern, 0).alias("heads"),
        F.regexp_extract_all(F.col(html), pattern, 1).alias("levels"),
        F.regexp_extract_all(F.col(html), pattern, 2).alias("inners"),
        F.split(F.col(html), HEADING, -1).alias("pieces"),
    )
    n = F.size("heads")
    # Each heading with the text up to the next heading of any rank.
    segments = F.transform("heads", lambda h, i: F.concat(h, F.get(F.col("pieces"), i + 1)))
    levels = F.transform("levels", lambda x: x.cast("int"))

    def section_end(i):
        later_higher = F.filter(
            F.transform(
                F.col("_levels"),
                lambda lv, j: F.when((j > i) & (lv <= F.get(F.col("_levels"), i)), j),
            ),
            lambda j: j.isNotNull(),
        )
        return F.coalesce(F.array_min(later_higher), n)

    sections = F.transform(
        "heads",
        lambda h, i: F.struct(
            (i + 1).cast("int").alias("section_num"),
            F.get(F.col("_levels"), i).alias("level"),
            F.get(F.col("inners"), i).alias("inner"),
            F.array_join(F.slice(F.col("_segments"), i + 1, section_end(i) - i), "").alias("html"),
        ),
    )
    exploded = (
        doc.withColumn("_levels", levels)
        .withColumn("_segments", segments)
        .select(key, F.explode(sections).alias("s"))
    )
    return exploded.select(
        key,
        F.col("s.section_num").alias("section_num"),
        F.col("s.level").alias("level"),
        strip_whitespace(F.regexp_replace(F.col("s.inner"), _INNER_TAG, "")).alias("title"),
        F.col("s.html").alias("html"),
    )


def section_text(html_col) -> Column:
    """A section's text for encoding: its HTML with every tag removed."""
    col = F.col(html_col) if isinstance(html_col, str) else html_col
    return F.regexp_replace(col, _INNER_TAG, "")
