from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, tag string, start string, rank string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, with ids from 1 on and columns whose names
    the operators use themselves."""

    def build(texts, ids=None):
        rows = [(i, t, "en", "x", "y", "z") for i, t in zip(ids or range(1, len(texts) + 1), texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, white, repeated, non-ASCII and long ones."""
    passage = " ".join(f"word{i % 97}x{i}" for i in range(120))
    return [
        None,
        "",
        " \n\t ",
        "one",
        "Two words",
        passage,
        passage,
        "before " + passage + " after",
        "before  " + passage[:400] + "\n\nelse",
        "naïve café 日本語 テキスト 😀 " * 30,
        "naïve café 日本語 テキスト 😀 " * 31,
        "a" * 5000,
        "a" * 300 + "b",
        "<|endoftext|> is text  here",
        " ".join(str(i * i) for i in range(40000)),
    ]
