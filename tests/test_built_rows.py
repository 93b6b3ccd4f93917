"""Operators on small works rows built here, odd rows included, against
plain-Python statements of the same rules."""

import hashlib
import re
import unicodedata

import pytest

from scholarflow.operators import hygiene
from scholarflow.operators.authors import author_affiliations, author_rows, widen_authors
from scholarflow.operators.corpus import select_corpus
from scholarflow.operators.reports import count_by_affiliation

SCHEMA = (
    "shard string, item int, doi string, title array<string>, "
    "published struct<date_parts: array<array<int>>>, "
    "created struct<date_parts: array<array<int>>, date_time: string, timestamp: bigint>, "
    "type string, author array<struct<given: string, family: string, affiliation: array<struct<name: string>>>>, "
    "abstract string"
)


def _aff(*names):
    return [{"name": n} for n in names]


def _author(given, family, affs=None):
    return {"given": given, "family": family, "affiliation": affs}


def _pub(parts):
    return None if parts is None else {"date_parts": parts}


def _created(ts):
    return {"date_parts": None, "date_time": None, "timestamp": ts}


# Made-up records for the test: every value is invented.
ROWS = [
    ("0.json.gz", 0, "10.5555/a1", ["Heat and health"], _pub([[2020, 5]]), _created(100), "journal-article",
     [_author("Ada", "Example", _aff("Example University"))],
     "<jats:title>Abstract</jats:title><jats:p>Adaptation to temperature\nlowers mortality.</jats:p>"),
    ("0.json.gz", 1, "10.5555/a1", ["Heat and health"], _pub([[2020, 5]]), _created(300), "journal-article",
     [_author("Ada", "Example", _aff("Example University"))],
     "Re-deposited: ADAPTATION, mortality and TEMPERATURE in Température."),
    ("0.json.gz", 1, "10.5555/a1", ["Heat and health"], _pub([[2020, 5]]), _created(300), "journal-article",
     [_author("Ada", "Example", _aff("Example University"))],
     "Re-deposited: ADAPTATION, mortality and TEMPERATURE in Température."),
    ("2.json.gz", 0, "10.5555/A1 ", [], _pub([[None]]), _created(None), "journal-article",
     [_author(None, "Solo", [])], "  Abstraction of adaptation, mortality, temperature\t "),
    ("2.json.gz", 1, None, None, _pub([[]]), None, "journal-article",
     [_author("G", None, _aff(None, "Inst A")), _author("H", "Second", None)],
     "adaptation mortality temperature"),
    ("10.json.gz", 0, "10.5555/b2", ["One", "Two"], None, _created(5), "journal-article", [],
     "adaptation mortality temperature"),
    ("10.json.gz", 1, "10.5555/b3", ["Many authors"], _pub([[2020]]), _created(7), "book-chapter",
     [_author(f"G{i}", f"F{i}", _aff(f"Inst {i}", None, f"Inst {i}b")) for i in range(6)],
     "<p>adaptation</p> <i>mortality</i> temperature"),
    ("10.json.gz", 2, "10.5555/b4", ["No authors"], _pub([[2020, 1, 1]]), _created(9), "journal-article", None,
     "adaptation mortality temperature"),
    ("11.json.gz", 0, "10.5555/b5", ["Markup only"], _pub([[2019]]), _created(1), "journal-article",
     [_author("X", "Y", _aff("  INST A  "))], "<adaptation mortality temperature>"),
    ("11.json.gz", 1, "10.5555/b6", ["No abstract"], _pub([[2020]]), _created(2), "journal-article",
     [_author("X", "Y", _aff("Inst A"))], None),
]


@pytest.fixture(scope="module")
def works(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _first(xs):
    return xs[0] if xs else None


def _year(pub):
    if not pub or not pub["date_parts"] or not pub["date_parts"][0]:
        return None
    return pub["date_parts"][0][0]


def _clean(s):
    s = re.sub(r"<[^>]+>", "", s.replace("Abstract", "")).replace("\n", " ")
    while s and unicodedata.category(s[0]) == "Zs":
        s = s[1:]
    while s and unicodedata.category(s[-1]) == "Zs":
        s = s[:-1]
    return s


def _names(affs):
    if not affs:
        return None
    return [a["name"] for a in affs if a["name"] is not None]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_corpus(works):
    want = []
    for shard, item, doi, title, pub, created, typ, authors, abstract in ROWS:
        first = _first(authors or [])
        if typ != "journal-article" or abstract is None or first is None or first["family"] is None:
            continue
        if not all(re.search(k, abstract, re.I | re.S) for k in ("adaptation", "mortality", "temperature")):
            continue
        uuid = hashlib.sha256(doi.encode()).hexdigest()[:10] if doi is not None else None
        name = None if first["given"] is None else f"{first['family']}, {first['given']}"
        want.append((uuid, doi, _first(title or []), name, _year(pub), _clean(abstract)))
    got = _rows(select_corpus(works))
    assert got == sorted(want, key=repr)
    assert len(got) == 5  # the first deposit, both copies of the re-deposit, the padded one, the markup-only one


def test_wide_and_long_authors(works):
    wide = widen_authors(works).collect()
    assert len(wide) == len([r for r in ROWS if r[7] is not None])
    for r in wide:
        src = [x for x in ROWS if (x[0], x[1], x[2]) == (r.shard, r.item, r.doi)][0]
        authors = src[7][:4]
        assert len(r.author) == len(authors)
        for i in range(4):
            a = authors[i] if i < len(authors) else None
            assert r[f"given_{i + 1}"] == (a["given"] if a else None)
            assert r[f"family_{i + 1}"] == (a["family"] if a else None)
            assert r[f"affiliation_{i + 1}"] == (_names(a["affiliation"]) if a else None)
    want_long = []
    for shard, item, doi, *_, authors, _abs in [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8]) for r in ROWS]:
        if authors is None:
            continue
        if not authors:
            want_long.append((shard, item, doi, 1, None, None, None))
        for i, a in enumerate(authors):
            want_long.append((shard, item, doi, i + 1, a["given"], a["family"], _names(a["affiliation"])))
    assert _rows(author_rows(works)) == sorted(want_long, key=repr)
    want_affs = []
    for shard, item, doi, *_rest in ROWS:
        authors = _rest[4]
        for i, a in enumerate(authors or []):
            for j, f in enumerate(a["affiliation"] or []):
                if f["name"] is not None:
                    want_affs.append((shard, item, doi, i + 1, j + 1, f["name"]))
    assert _rows(author_affiliations(works)) == sorted(want_affs, key=repr)


def test_dedupe_and_doi_variants(works):
    got = {r.doi: r for r in hygiene.dedupe_works(works).collect()}
    assert set(got) == {"10.5555/a1", "10.5555/A1 ", "10.5555/b2", "10.5555/b3", "10.5555/b4", "10.5555/b5", "10.5555/b6"}
    assert got["10.5555/a1"].copies == 3 and got["10.5555/a1"].created_timestamp == 300
    assert got["10.5555/A1 "].created_timestamp is None and got["10.5555/A1 "].year is None
    variants = _rows(hygiene.doi_case_variants(works))
    assert variants == [("10.5555/A1 ", "10.5555/a1", 1), ("10.5555/a1", "10.5555/a1", 3)]


def test_dedupe_keeps_the_current_records(works):
    current = hygiene.current_records(works).where("doi is not null")
    want = sorted((r.doi, r.created.timestamp if r.created else None) for r in current.collect())
    assert sorted((r.doi, r.created_timestamp) for r in hygiene.dedupe_works(works).collect()) == want


def test_affiliation_counts(works):
    got = [tuple(r) for r in count_by_affiliation(works, 2020).collect()]
    # First author's first named affiliation, 2020 works of any type.
    assert got == [("Example University", 3), ("Inst 0", 1), ("Inst A", 1)]
