"""Phrases whose words keep company, mined from stripes.

A stripe belongs to a prefix of up to three words and counts the words that
follow it, and every figure comes from the stripes' entries: the count of a
phrase is its entry, the counts of its parts are entries too, and the largest
entries around a phrase tell whether it mostly belongs to a longer one.
A stripe travels as its entries, so a prefix followed by very many words is
never gathered in one task.

Most phrases are rare, and none is more common than a part of it. The texts are
read once for each length, and only phrases whose parts are all common are
counted: common words are numbered, and a filter of fixed size marks the common
phrases of the lengths before. A filter that marks too many lets more phrases
through, never fewer, and their counts then leave them out. Phrases are counted
as the numbers of their words and spelled out only once they are known to be
common, so that each is spelled once and not by every task that meets it.

The numbered words go to every task: those that occur `least` times, so far
fewer than the texts have.

Cases: null texts are empty; rows without a language share the name `und`;
phrases end where a piece ends; repeated rows count as often as they occur;
equal scores go to the more frequent, then to the smaller phrase; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.llm.common import saved

LONGEST = 4
_FILTER_BITS = 1 << 26
#: Words that a task merges at once, besides the rest of the text it is in.
_CHUNK_WORDS = 1 << 21
#: Counts that a task hands over at once, so that few wait in memory.
_BATCH_ROWS = 1 << 16

#: A-Z in lower case, tabs as spaces, and all that ends a piece as a line feed.
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9
)
#: Stands between two pieces; no UTF-8 text holds this byte.
_END = b"\xff"


class _Numbers(dict):
    """Numbers words in the order of their first look-up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(batches) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """(language, distinct words, all words in order as numbers) of one
    stretch of texts after the other; number 0 ends a piece."""
    chunks: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}

    def closed():
        for lang, (numbers, parts) in chunks.items():
            yield lang, list(numbers), np.concatenate([*parts, np.zeros(LONGEST, np.int64)])
        chunks.clear()

    held = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = text.translate(_PLAIN).replace(b"\n", b" \xff ").split()
            words.append(_END)
            numbers, parts = chunks.setdefault(lang, (_Numbers({_END: 0}), []))
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            held += len(words)
            if held >= _CHUNK_WORDS:
                yield from closed()
                held = 0
    yield from closed()


class _CommonWords:
    """Numbers from 1 on for the common words of all languages; 0 is no such word."""

    def __init__(self, counts: DataFrame):
        table = counts.select("lang", F.col("next").cast("binary").alias("word")).toArrow().sort_by("lang")
        self.langs, self.words = table["lang"].combine_chunks(), table["word"].combine_chunks()
        sizes = table.group_by("lang", use_threads=False).aggregate([([], "count_all")]).to_pydict()
        ends = np.cumsum(sizes["count_all"], dtype=np.int64).tolist()
        self.spans = dict(zip(sizes["lang"], zip([0, *ends], ends)))

    def numbers(self, lang: str, words: list[bytes]) -> np.ndarray:
        start, end = self.spans.get(lang, (0, 0))
        found = pc.index_in(pa.array(words, pa.binary()), value_set=self.words[start:end])
        places = found.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        return np.where(places < 0, 0, places + start + 1)

    def spelled(self, numbers: np.ndarray) -> pa.Array:
        return self.words.take(pa.array(numbers - 1))


def _phrases(text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of 2 to 4 numbered words that begin at these places, each as
    two numbers: its first two words, and the rest."""
    first = text[at] << 32 | text[at + 1]
    if length == 2:
        return first, np.zeros_like(first)
    return first, text[at + 2] if length == 3 else text[at + 2] << 32 | text[at + 3]


def _counted(first: np.ndarray, rest: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(first, rest, n) of the distinct phrases, in small batches."""
    order = np.lexsort((first, rest))
    first, rest = first[order], rest[order]
    new = np.r_[True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])][: len(first)]
    starts = np.flatnonzero(new)
    n = np.diff(np.r_[starts, len(first)])
    yield from pa.table({"first": first[starts], "rest": rest[starts], "n": n}).to_batches(max_chunksize=_BATCH_ROWS)


def _places(first: np.ndarray, rest: np.ndarray, size: int) -> np.ndarray:
    """Where a filter of `size` bits, a power of two, marks these phrases."""
    mixed = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + rest.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x5851F42D4C957F2D)
    return mixed >> np.uint64(32) & np.uint64(size - 1)


def _marked(bits: np.ndarray, first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    place = _places(first, rest, 64 * len(bits))
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _with_marks(bits: np.ndarray, counts: DataFrame) -> np.ndarray:
    """`bits` with a bit for each of the phrases in `counts`."""
    size = 64 * len(bits)

    def placed(batches):
        for batch in batches:
            place = _places(batch["first"].to_numpy(), batch["rest"].to_numpy(), size)
            yield pa.record_batch([pa.array(place.view(np.int64))], names=["place"])

    marks = (
        counts.select("first", "rest")
        .mapInArrow(placed, "place long")
        .select(F.shiftright("place", 6).alias("block"), (F.col("place") % 64).cast("int").alias("bit"))
        .groupBy("block")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
        .toArrow()
    )
    marked = bits.copy()
    marked[marks["block"].to_numpy()] |= marks["bits"].to_numpy().view(np.uint64)
    return marked


def _word_counts(texts: DataFrame, least: int) -> DataFrame:
    """(lang, length, prefix, next, n) of single words, and of all words together."""

    def counted(batches):
        for lang, words, text in _chunks(batches):
            n = np.bincount(text, minlength=len(words))
            n[0] = np.count_nonzero(text)
            langs = pa.array([lang] * len(words), pa.string())
            columns = [langs, pa.array([b"", *words[1:]], pa.binary()), pa.array(n)]
            yield pa.record_batch(columns, names=["lang", "next", "n"])

    return (
        texts.mapInArrow(counted, "lang string, next binary, n long")
        .groupBy("lang", F.col("next").cast("string").alias("next"))
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
        .select("lang", F.expr("IF(next = '', 0, 1)").alias("length"), F.lit("").alias("prefix"), "next", "n")
    )


def _phrase_counts(texts: DataFrame, common: _CommonWords, bits: np.ndarray, length: int, least: int) -> DataFrame:
    """(first, rest, n) of the phrases of this length, by the numbers of their words."""

    def counted(batches):
        for lang, words, text in _chunks(batches):
            text = common.numbers(lang, words)[text]
            at = np.flatnonzero((text[:-1] > 0) & (text[1:] > 0))
            for shorter in range(2, length):
                at = at[_marked(bits, *_phrases(text, at, shorter))]
                at = at[:-1][np.diff(at) == 1]  # the one that begins a word later is common too
            yield from _counted(*_phrases(text, at, length))

    return (
        texts.mapInArrow(counted, "first long, rest long, n long")
        .groupBy("first", "rest")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
    )


def _spelled(counts: DataFrame, common: _CommonWords, length: int) -> DataFrame:
    """(lang, length, prefix, next, n) of phrases counted by the numbers of their words."""

    def spelled(batches):
        for batch in batches:
            first, rest = batch["first"].to_numpy(), batch["rest"].to_numpy()
            numbers = [first >> 32, first & 0xFFFFFFFF]
            numbers += {2: [], 3: [rest], 4: [rest >> 32, rest & 0xFFFFFFFF]}[length]
            *prefix, last = map(common.spelled, numbers)
            columns = [
                common.langs.take(pa.array(numbers[0] - 1)),
                pc.binary_join_element_wise(*prefix, b" "),
                last,
                batch["n"],
            ]
            yield pa.record_batch(columns, names=["lang", "prefix", "next", "n"])

    return counts.mapInArrow(spelled, "lang string, prefix binary, next binary, n long").select(
        "lang", F.lit(length).alias("length"), F.col("prefix").cast("string"), F.col("next").cast("string"), "n"
    )


def stripes(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, length, prefix, next, n): the entries of all stripes that occur
    `least` times, by language. `length` counts the words of prefix and next; the
    prefix of length 1 is empty. One entry of length 0 for each language counts all
    its words."""
    texts = docs.select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    entries = saved(_word_counts(texts, least), "words")
    common = _CommonWords(entries.where("length = 1"))
    bits = np.zeros(_FILTER_BITS // 64, np.uint64)
    for length in range(2, LONGEST + 1):
        counts = saved(_phrase_counts(texts, common, bits, length, least), "phrases")
        entries = entries.unionByName(_spelled(counts, common, length))
        if length < LONGEST:
            bits = _with_marks(bits, counts)
    return entries


def collocations(
    docs: DataFrame,
    top: int = 2000,
    least: int = 30,
    part_of_longer: int = 80,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases.

    A phrase of 2 to 4 words that occurs a >= `least` times is cut in two where
    that leaves the lowest score, 2,000,000 a / (l + r) for parts that occur
    l and r times: at most a million, when they occur only together. Phrases that
    are inside one longer phrase in `part_of_longer` per cent of cases are left
    out. n counts all words of the language.
    """
    entries = saved(stripes(docs, least, lang_col, text_col), "phrases")
    counts = entries.where("length > 0").select(
        "lang", "length", F.ltrim(F.concat_ws(" ", "prefix", "next")).alias("phrase"), F.col("n").alias("a")
    )
    phrases = counts.where("length > 1")

    cuts = phrases.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"),
        F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - length)").alias("rest"),
    )
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = (
        cuts.join(firsts, ["lang", "first"])
        .join(rests, ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    # A longer phrase around this one holds a phrase one word longer, at least as common.
    shorter = [F.expr(f"substring_index(phrase, ' ', {end})") for end in ("length - 1", "1 - length")]
    around = phrases.where("length > 2").select("lang", F.explode(F.array(*shorter)).alias("phrase"), "a")
    longer = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * part_of_longer, F.lit(True))
    )

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = entries.where("length = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
