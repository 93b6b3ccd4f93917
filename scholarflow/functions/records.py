"""Column functions for bibliographic records: ids, names, years and lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarflow.functions.columns import as_column
from scholarflow.functions.text import strip_whitespace

# Hex digits of SHA-256 kept in a paper id. Ten digits (40 bits) are the
# established key length; about n^2 / 2^41 pairs collide among n DOIs.
PAPER_ID_DIGITS = 10

# Hex digits read as an unsigned integer for the numeric id; 15 digits
# (60 bits) always fit a signed 64-bit long.
NUMERIC_ID_DIGITS = 15


def paper_id(doi, digits: int = PAPER_ID_DIGITS) -> Column:
    """Short paper id: the first `digits` lower-case hex digits of SHA-256.

    The DOI is hashed exactly as stored (UTF-8, case and spaces matter); a null
    DOI gives a null id.
    """
    return F.substring(F.sha2(as_column(doi), 256), 1, digits)


def numeric_id(doi, digits: int = NUMERIC_ID_DIGITS) -> Column:
    """64-bit numeric id: the first `digits` hex digits of SHA-256 as a number."""
    if not 1 <= digits <= 15:
        raise ValueError("numeric ids use 1 to 15 hex digits to fit a long")
    hexdigits = F.substring(F.sha2(as_column(doi), 256), 1, digits)
    return F.conv(hexdigits, 16, 10).cast("bigint")


def first_element(col) -> Column:
    """First entry of a list; null for a null or empty list."""
    return F.get(as_column(col), 0)


def first_authors(authors, n: int = 4) -> Column:
    """The first n entries of an author list (all of a shorter list)."""
    return F.slice(as_column(authors), 1, n)


def year_from_date_parts(date_parts) -> Column:
    """First number of the first date-parts entry as an int; null if missing."""
    return F.get(F.get(as_column(date_parts), 0), 0).cast("int")


def publication_year(published) -> Column:
    """Year of a `published` struct holding `date_parts`."""
    return year_from_date_parts(as_column(published).getField("date_parts"))


def family_given(family, given) -> Column:
    """'Family, Given'; null when either part is null."""
    return F.concat(as_column(family), F.lit(", "), as_column(given))


def given_family(given, family) -> Column:
    """'Given Family'; null when either part is null."""
    return F.concat(as_column(given), F.lit(" "), as_column(family))


def affiliation_names(affiliations) -> Column:
    """Names of an author's affiliation entries, in order.

    Entries with a null name are skipped, which can leave []; a null or empty
    list gives null.
    """
    aff = as_column(affiliations)
    names = F.array_compact(F.transform(aff, lambda a: a.getField("name")))
    return F.when(F.size(aff) > 0, names)


def first_affiliation_name(affiliations) -> Column:
    """First non-null affiliation name of an author; null if there is none."""
    return F.get(affiliation_names(affiliations), 0)


def shard_number(shard) -> Column:
    """Integer before the first '.' of a dump file name such as '12.json.gz'.

    Null for a name that does not start with a number, rather than an error.
    """
    return F.substring_index(as_column(shard), ".", 1).try_cast("bigint")


def normalized_doi(doi) -> Column:
    """A stored DOI compared loosely: white space trimmed, lower-cased."""
    return F.lower(strip_whitespace(doi))


# Prefixes removed from exported DOIs before matching: 'doi:', or a web
# address 'http://host/' or 'https://host/'; the prefix case is ignored.
_DOI_PREFIX = r"(?i)\A(?:doi:|https?://[^/]+/)"


def export_doi(doi) -> Column:
    """Normalise a DOI from a reference-manager export for matching.

    Trim white space, remove one leading 'doi:' or 'http(s)://host/', then
    lower-case. A null DOI gives null.
    """
    return F.lower(F.regexp_replace(strip_whitespace(doi), _DOI_PREFIX, ""))
