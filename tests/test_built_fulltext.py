"""Full-text store operators on a listing built here, against plain-Python rules."""

import hashlib

from scholarflow.operators import fulltext


def _id(doi):
    return hashlib.sha256(doi.encode()).hexdigest()[:10]


DOIS = ["10.5555/p1", "10.5555/p2", "10.5555/p3", "10.5555/p4"]
IDS = [_id(d) for d in DOIS]

# Made-up store listing: paths, sizes and ids are invented.
LISTING = [
    (f"file:/store/vol0/{IDS[0][:2]}/{IDS[0]}.pdf", 120),
    (f"file:/store/vol0/rescan/{IDS[0]}.pdf", 90),
    (f"file:/store/vol0/{IDS[1][:2]}/{IDS[1]}.pdf", 0),
    (f"file:/store/vol1/{IDS[2][:2]}/{IDS[2]}.PDF", 50),
    (f"file:/store/vol1/{IDS[3][:2]}/{IDS[3]}.pdf.part", 50),
    (f"file:/store/vol1/{IDS[3][:2]}/{IDS[3]}.txt", 50),
    ("file:/store/vol1/ff/ffffffffff.pdf", 10),
]


def test_store_jobs(spark):
    listing = spark.createDataFrame(LISTING, "path string, length bigint")
    corpus = spark.createDataFrame(
        [(_id(d), d, 2020 + i % 2) for i, d in enumerate(DOIS)] + [(IDS[0], DOIS[0], 2020), (None, None, 2020)],
        "uuid string, doi string, year int",
    )
    works = spark.createDataFrame([(d,) for d in DOIS] + [(None,)], "doi string")

    pdfs = sorted(tuple(r) for r in fulltext.pdf_files(listing).collect())
    want_pdfs = sorted((p, p.rsplit("/", 1)[1][:-4], n) for p, n in LISTING if p.endswith(".pdf"))
    assert pdfs == want_pdfs

    stored = {p.rsplit("/", 1)[1][:-4] for p, n in LISTING if p.endswith(".pdf") and n > 0}
    missing = sorted(tuple(r) for r in fulltext.missing_fulltext(corpus, listing, "/in/").collect())
    assert missing == sorted((u, d, f"/in/{u}.pdf") for u, d in {(_id(d), d) for d in DOIS} if u not in stored)

    coverage = {r.year: (r.papers, r.with_fulltext, r.missing) for r in fulltext.fulltext_coverage(corpus, listing).collect()}
    assert coverage == {2020: (2, 1, 1), 2021: (2, 0, 2)}

    orphans = [r.stem for r in fulltext.orphan_files(listing, works).collect()]
    assert orphans == ["ffffffffff"]
