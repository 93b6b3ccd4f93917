import re

import pytest

from scholarflow.operators.sections import split_sections
from scholarflow.plans import fulltext

HEADING = re.compile(r"<h([1-6])(?:\s[^>]*)?>(.*?)</h\1\s*>", re.I | re.S)


def brute_sections(html):
    """Sections found by scanning heading matches one by one."""
    heads = list(HEADING.finditer(html))
    out = []
    for i, m in enumerate(heads):
        level = int(m.group(1))
        end = len(html)
        for later in heads[i + 1:]:
            if int(later.group(1)) <= level:
                end = later.start()
                break
        title = re.sub(r"<[^>]*>", "", m.group(2)).strip()
        out.append((i + 1, level, title, html[m.start():end]))
    return out


def test_nested_sections_example(spark):
    df = spark.createDataFrame([("d", "x<h1>A</h1>a<h2>B</h2>b<h1>C</h1>c")], "path string, html string")
    got = [tuple(r)[1:] for r in split_sections(df).orderBy("section_num").collect()]
    assert got == [
        (1, 1, "A", "<h1>A</h1>a<h2>B</h2>b"),
        (2, 2, "B", "<h2>B</h2>b"),
        (3, 1, "C", "<h1>C</h1>c"),
    ]


def test_heading_forms(spark):
    html = ' pre <H2 class="t">  One <i>x</i> </H2>p<h3>Sub</h3>q<hr><header>h</header><h2>Two</h2>'
    df = spark.createDataFrame([("d", html), ("e", "no headings"), ("f", None)], "path string, html string")
    got = sorted(tuple(r) for r in split_sections(df).collect())
    want = [("d",) + s for s in brute_sections(html)]
    assert got == want
    assert [g[3] for g in got] == ["One x", "Sub", "Two"]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_split_sections_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in fulltext.split_sections(spark, tables).collect())
    docs = spark.read.parquet(f"{tables}/fulltext_html.parquet").collect()
    want = sorted((d.path,) + s for d in docs if d.html is not None for s in brute_sections(d.html))
    assert len(got) == len(want) > 0
    assert got == want


def test_methods_sections_are_method_titled_sections_of_top_hits(spark, sf01):
    got = fulltext.methods_sections(spark, sf01).collect()
    hits = {r.uuid for r in fulltext.top_hits(
        fulltext.corpus(spark, sf01),
        spark.read.parquet(f"{sf01}/paper_vectors.parquet"),
        fulltext.stored_question_vector(spark, sf01, 1000003),
        30,
    ).collect()}
    docs = spark.read.parquet(f"{sf01}/fulltext_html.parquet").collect()
    want = set()
    for d in docs:
        if d.html is None or not d.path.endswith(".pdf"):
            continue
        stem = d.path.rsplit("/", 1)[-1][:-4]
        if stem not in hits:
            continue
        for num, _, title, html in brute_sections(d.html):
            if "method" in title.lower():
                want.add((stem, d.path, num, title, html))
    assert {tuple(r) for r in got} == want
