"""Deduplication operators against brute force over small built texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from scholarflow.llm import automata, recipes, repeats, simhash, suffixes
from scholarflow.operators import components

WHITE = r"[\x20\x09-\x0D]"


def covered(sequences: list, window: int) -> list[np.ndarray]:
    """For each sequence, which units lie in a window that also starts elsewhere."""
    times = Counter(s[i : i + window] for s in sequences for i in range(len(s) - window + 1))
    out = []
    for s in sequences:
        mask = np.zeros(len(s), bool)
        for i in range(len(s) - window + 1):
            if times[s[i : i + window]] > 1:
                mask[i : i + window] = True
        out.append(mask)
    return out


def shared_texts(n: int, seed: int) -> list[str]:
    """Texts of random words that share passages of many lengths."""
    rng = random.Random(seed)
    words = [f"{rng.choice('abcdefgh')}{i}" for i in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randint(20, 120))) for _ in range(6)]
    out = []
    for _ in range(n):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 2)):
            whole = rng.choice(passages)
            a = rng.randint(0, len(whole) // 2)
            parts += [whole[a : a + rng.randint(50, 700)], " ".join(rng.choices(words, k=rng.randint(0, 9)))]
        out.append(" ".join(parts))
    return out


@pytest.mark.parametrize("most_contexts", [repeats.MOST_CONTEXTS, 2])
def test_repeated_strings_are_removed_from_bytes(documents, odd_texts, monkeypatch, most_contexts):
    monkeypatch.setattr(repeats, "MOST_CONTEXTS", most_contexts)
    texts = odd_texts[:-1] + shared_texts(60, 1)
    found = {r.doc_id: r for r in suffixes.remove_repeats(documents(texts)).collect()}
    raw = [(t or "").encode() for t in texts]
    assert len(found) == len(texts)
    for i, (text, mask) in enumerate(zip(raw, covered(raw, 200)), 1):
        assert found[i].n_bytes == len(text)
        assert bytes(found[i].kept) == np.frombuffer(text, np.uint8)[~mask].tobytes()
        assert sum(s.stop - s.start for s in found[i].spans) == mask.sum()


def test_repeated_passages_are_removed_from_words(documents, odd_texts):
    texts = odd_texts + shared_texts(60, 2)
    found = {r.doc_id: r for r in automata.remove_passages(documents(texts), carry=("lang", "start")).collect()}
    words = [tuple(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    for i, (own, mask) in enumerate(zip(words, covered(words, 35)), 1):
        row = found[i]
        assert row.n_words == len(own) and row.lang == "en" and row.start == "y"
        assert re.findall(r"[^\x20\x09-\x0D]+", row.text) == [w for w, gone in zip(own, mask) if not gone]
        if not mask.any():
            assert row.text == (texts[i - 1] or "")


def test_rows_that_repeat_with_their_id_lose_what_they_share(documents):
    text = " ".join(f"w{i}" for i in range(100))
    rows = automata.remove_passages(documents([text, text, "other"], ids=[7, 7, None])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, "other"), (7, ""), (7, "")]


def test_long_texts_are_read_in_parts(documents, monkeypatch):
    monkeypatch.setattr(repeats, "_PART", 64)
    texts = shared_texts(25, 3)
    found = {r.doc_id: r for r in automata.remove_passages(documents(texts)).collect()}
    words = [tuple(t.split()) for t in texts]
    for i, (own, mask) in enumerate(zip(words, covered(words, 35)), 1):
        assert found[i].text.split() == [w for w, gone in zip(own, mask) if not gone]


@pytest.mark.parametrize("finder", [suffixes.repeated_windows, automata.repeated_windows])
def test_finders_report_exactly_the_repeated_windows(finder):
    rng = random.Random(5)
    for _ in range(400):
        window = rng.choice([2, 3, 5, 9])
        base = bytes(rng.choice(b"ab") for _ in range(60))
        made = []
        for _ in range(rng.randint(2, 6)):
            at = rng.randint(0, 50)
            made.append(base[at : at + rng.randint(0, 30)] + bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 9))))
        times = Counter(s[i : i + window] for s in made for i in range(len(s) - window + 1))
        want = {(k, i) for k, s in enumerate(made) for i in range(len(s) - window + 1) if times[s[i : i + window]] > 1}
        found = finder([np.frombuffer(s, np.uint8).astype(np.uint64) for s in made], window)
        assert {(k, i) for k, first, last in found for i in range(first, last + 1)} == want


def test_maximal_repeats_carry_all_their_occurrences():
    strings = [b"xabcdey", b"zabcdew", b"qabcdq"]
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    left = np.repeat([7, 15, 22], [8, 8, 7]) - np.arange(len(text))
    order, shared = suffixes.suffix_order(text, left, 3)
    found = {(n, tuple(sorted(p.tolist()))) for n, p in suffixes.maximal_repeats(order, shared, np.r_[-1, text[:-1].astype(int)], 3)}
    assert found == {(5, (1, 9)), (4, (1, 9, 17))}


def test_exact_groups(documents, odd_texts):
    texts = [*odd_texts, "T wo words ", "Two\twords", "Twowords", *(["same text"] * 40), "x" * 6000, "x" * 6001]
    found = recipes.exact_groups(documents(texts)).collect()
    groups = defaultdict(list)
    for i, text in enumerate(texts, 1):
        groups[re.sub(WHITE, "", text or "")].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want
    assert len(found) == len(texts)


def test_recipes_use_no_python_code(documents):
    plan = recipes.exact_groups(documents(["a", "b"]))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def plain_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(documents, odd_texts):
    rng = random.Random(6)
    base = [f"w{rng.randint(0, 5000)}" for _ in range(600)]
    near = []
    for _ in range(40):
        copy = list(base)
        copy[rng.randrange(600)] = "changed"
        near.append(" ".join(copy))
    texts = odd_texts[:-1] + near
    prints = [plain_simhash(t or "") for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r for r in simhash.near_groups(documents(texts)).collect()}
    assert [found[i + 1].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i + 1].component_id - 1 for i in range(len(texts))] == group
    assert max(Counter(group).values()) > 2


def test_near_links_connect_every_close_pair(spark):
    rng = random.Random(7)
    prints = {0, -1, 1 << 62}
    for _ in range(30):
        seed = rng.getrandbits(64) - (1 << 63)
        prints.add(seed)
        for _ in range(rng.choice([0, 3, 40])):
            seed ^= 1 << rng.randrange(63) if rng.random() < 0.5 else 7 << rng.randrange(60)
            prints.add(seed)
    known = sorted(prints)
    links = [(r.a, r.b) for r in simhash.near_links(spark.createDataFrame([(p,) for p in known], "fingerprint long")).collect()]
    mask = (1 << 64) - 1

    def reached(pairs):
        parent = {p: p for p in known}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in pairs:
            parent[root(a)] = root(b)
        return {frozenset(p for p in known if root(p) == r) for r in map(root, known)}

    assert all(((a ^ b) & mask).bit_count() <= 3 for a, b in links)
    close = [(a, b) for a in known for b in known if a < b and ((a ^ b) & mask).bit_count() <= 3]
    assert reached(links) == reached(close)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)] + [(5, 5), (200, 5)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    found = {r.node: r.component for r in components.smallest_reachable(links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]}


def test_empty_tables(documents):
    none = documents([])
    for made in (suffixes.remove_repeats, automata.remove_passages, recipes.exact_groups, simhash.near_groups):
        assert made(none).count() == 0


@pytest.mark.parametrize("ids", [[None] * 5, [7] * 5, [None, 1, 1, 2, None]])
def test_stages_keep_one_row_of_each_group_whatever_the_ids(spark, documents, ids):
    import corpus_pipeline

    text = " ".join(f"word{i}" for i in range(200))
    # Two copies, one that differs in white space, a near copy and another text.
    docs = documents([text, text, text.replace(" ", "  "), text + " end", "something else entirely"], ids)
    distinct = corpus_pipeline.distinct_documents(spark, docs, "")
    assert distinct.columns == docs.columns
    assert sorted(" ".join(r.text.split()) for r in distinct.collect()) == sorted([text, text + " end", "something else entirely"])
    apart = corpus_pipeline.apart_documents(spark, distinct, "").collect()
    assert len(apart) == 2 and "something else entirely" in {r.text for r in apart}
