"""Quality rules learned as a decision list.

Each text is reduced to a few counts, among them its symbols, repeated lines and
repeated phrases. Sequential covering learns from labelled ones: a rule grows
threshold by threshold, each the one that gains most information on two
thirds of the rows, loses its last thresholds again while that helps on the
other third, and takes the rows it covers away; learning ends when new rules, on
several splits, would be wrong more often than right. The list is a Spark expression,
`CASE WHEN ... THEN ...`, that reads like a hand-written filter.

Cases: a null or empty text has zero counts; labels that are null or name no text
are left out, and without labels of both kinds no rule is learned, so
everything is kept; repeated rows are judged alike, each on its own; an empty table
gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from scholarflow.llm.common import id_and_text

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_exclamations",
    "n_lines",
)
_WHITE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
#: Splits of the rows tried for one more rule.
_TRIES = 5
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_counts(text: str) -> tuple[int, ...]:
    """`COUNTS` of one text. Words stand between ASCII white space."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(_WHITE)]
    numbers = dict(zip(words, range(len(words))))
    return (
        len(words),
        len(text) - (len(raw) - len(raw.translate(None, _WHITE))),
        len(raw) - len(raw.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))),
        len(raw) - len(raw.translate(None, _CAPITALS)),
        raw.count(b"!"),
        len(lines),
    )


def _repeated(words: np.ndarray) -> int:
    """How many words lie in windows of three that occur twice or more."""
    if len(words) < 4:
        return 0
    pairs = np.unique(words[:-1] * len(words) + words[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(words) + words[2:], return_inverse=True, return_counts=True)
    often = times[which] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : len(words) - 2 + i] |= often
    return int(covered.sum())


def add_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, *COUNTS) for every row, from its whole text."""
    texts = id_and_text(docs, id_col, text_col)
    schema = StructType([texts.schema["doc_id"], *(StructField(name, LongType()) for name in COUNTS)])

    def counted(batches):
        for batch in batches:
            found = np.array([text_counts(t) for t in batch.column(1).to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield pa.record_batch([batch.column(0), *map(pa.array, found.T)], names=schema.names)

    return texts.mapInArrow(counted, schema)


def shares() -> dict[str, Column]:
    """What rules compare with thresholds: figures that don't grow with the text."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "letters a word": F.col("word_chars") / words,
        "symbols a word": F.col("n_symbols") / words,
        "repeated words": F.col("n_repeat_words") / words,
        "repeated lines": F.col("n_dup_lines") / lines,
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "exclamations a word": F.col("n_exclamations") / words,
    }


@dataclass(frozen=True)
class Test:
    """One threshold: the share is at most, or above, a value."""

    share: int
    above: bool
    value: float

    def holds(self, rows: np.ndarray) -> np.ndarray:
        return (rows[:, self.share] > self.value) == self.above


def _covered(rule: list[Test], rows: np.ndarray) -> np.ndarray:
    return np.all([test.holds(rows) for test in rule], axis=0)


def _best_test(rows: np.ndarray, bad: np.ndarray) -> tuple[float, Test | None]:
    """The threshold that gains most: bad rows it keeps, times the bits by
    which they become more certain."""
    before = np.log2(bad.mean())
    best = (1e-9, None)
    for share in range(rows.shape[1]):
        order = rows[:, share].argsort(kind="stable")
        values, hits = rows[order, share], bad[order].cumsum()
        ends = np.flatnonzero(values[:-1] < values[1:])
        for above in (False, True):
            kept = len(rows) - ends - 1 if above else ends + 1
            right = hits[-1] - hits[ends] if above else hits[ends]
            gain = right * (np.log2(np.maximum(right, 1e-9) / kept) - before)
            if len(gain) and gain.max() > best[0]:
                at = ends[gain.argmax()]
                best = (gain.max(), Test(share, above, float(values[at] + values[at + 1]) / 2))
    return best


def _grow(rows: np.ndarray, bad: np.ndarray) -> list[Test]:
    rule: list[Test] = []
    while bad.any() and not bad.all():
        _, test = _best_test(rows, bad)
        if test is None:
            break
        rule.append(test)
        inside = test.holds(rows)
        rows, bad = rows[inside], bad[inside]
    return rule


def _worth(rule: list[Test], rows: np.ndarray, bad: np.ndarray) -> float:
    """Right less wrong, as a share of the rows covered."""
    inside = _covered(rule, rows)
    return (2 * bad[inside].sum() - inside.sum()) / max(inside.sum(), 1)


def learn(rows: np.ndarray, bad: np.ndarray, seed: int = 1) -> list[list[Test]]:
    """The ordered rules that find `bad` rows; all other rows are good."""
    rules: list[list[Test]] = []
    if bad.all():
        return rules
    rng, misses = np.random.default_rng(seed), 0
    while bad.any() and misses < _TRIES:
        held = rng.random(len(rows)) < 1 / 3
        rule = _grow(rows[~held], bad[~held])
        misses += 1
        if not rule:
            continue
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: _worth(r, rows[held], bad[held]))
        inside = _covered(rule, rows)
        if _worth(rule, rows[held], bad[held]) > 0 and bad[inside].any():
            rules.append(rule)
            rows, bad, misses = rows[~inside], bad[~inside], 0
    return rules


def fit(
    counts: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", max_rows: int = 20000
) -> list[list[Test]]:
    """Learn from the counts of about `max_rows` labelled texts, or all if they
    are fewer, chosen by a hash of their id; label 0 is bad and 1 is good."""
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    labelled = counts.join(known.where("label IN (0, 1)"), "doc_id").select("doc_id", "label", *shares().values())
    share = min(max_rows / max(labelled.count(), 1), 1.0)
    chosen = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30)) < int(share * (1 << 30))
    found = labelled.where(chosen).drop("doc_id").toPandas().to_numpy(np.float64)
    found = found[np.lexsort(found.T)]  # tasks return rows in any order
    return learn(found[:, 1:], found[:, 0] == 0)


def verdict(rules: list[list[Test]]) -> Column:
    """The list as one expression over `COUNTS`: false for texts that a rule
    finds bad, true for all others."""
    columns = list(shares().values())
    found = F.lit(True)
    for rule in reversed(rules):
        tests = [(columns[t.share] > t.value) == F.lit(t.above) for t in rule]
        met = tests[0]
        for test in tests[1:]:
            met = met & test
        found = F.when(met, F.lit(False)).otherwise(found)
    return found
