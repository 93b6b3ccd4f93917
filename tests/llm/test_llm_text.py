"""Text operators: exact round trips, agreement with libraries, held-out accuracy."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scholarflow.llm import bpe, chat, extraction, fingerprints, packing, quality
from scholarflow.llm.blocks import page_blocks
from scholarflow.llm.layouts import labelled_page
from scholarflow.llm.tokens import TextCodec, Vocabulary

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(FILE)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def test_codecs_agree_with_the_tokenizers_library(vocabulary, tokenizer, odd_texts):
    # Made-up mixtures of white space, special tokens and scripts.
    rng = random.Random(1)
    parts = ["a", "the", " ", " ", "\n", "\t", "é", "日", "1", "!", "'s", "\0", "\x1f", "\x85", "\xa0", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)] + [t or "" for t in odd_texts]
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for codec in (TextCodec(vocabulary), bpe.trie_codec(vocabulary)):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode(texts)] == want


def test_encode_and_decode(documents, vocabulary, tokenizer, odd_texts):
    encoded = bpe.encode(documents(odd_texts), vocabulary)
    decoded = {r.doc_id: r.text for r in bpe.decode(encoded, vocabulary).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(odd_texts, 1)}
    digests = {r.doc_id: r.n_tokens for r in bpe.round_trip(documents(odd_texts), vocabulary).collect()}
    assert digests == {r.doc_id: len(r.ids) for r in encoded.collect()}


def test_ids_that_cut_a_character_decode_like_the_library(vocabulary, tokenizer):
    ids = tokenizer.encode("日本😀", add_special_tokens=False).ids
    decoder = bpe.Decoder(vocabulary)
    for cut in range(len(ids)):
        assert decoder.decode(ids[cut:]) == tokenizer.decode(ids[cut:], skip_special_tokens=False)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system", "tool", "", "end", "a|>b", "é "]),
            st.lists(
                st.sampled_from(["<", "[", "s>", "/s>", "INST]", "</s>", "[INST]", "<<SYS>>", "<|", "|>", "<|end|>", "a", "\\", " ", "\n"])
            ).map("".join),
        )
    )
)
@settings(max_examples=400, deadline=None)
def test_chats_read_back_exactly(turns):
    assert chat.parse("".join(chat.render(role, text)[0] for role, text in turns)) == turns


def test_loss_covers_assistant_texts_alone(spark):
    # A made-up chat with null fields and a repeated row.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s> yes"), (1, 1, "assistant", "</s> yes"), (1, None, None, None), (None, 0, "assistant", "x")]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    learned = sorted(r.segment[r.loss_start : r.loss_end] for r in formatted.collect() if r.loss_end)
    assert learned == ["<\\/s> yes", "<\\/s> yes", "x"]
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.read_back(formatted).collect()}
    assert found == {1: (4, 16), None: (1, 1)}


def test_packing_is_exact_and_tight(documents, vocabulary, tokenizer, odd_texts):
    rng = random.Random(2)
    texts = odd_texts + ["word " * rng.choice([rng.randint(1, 900), 3000]) + str(i) for i in range(300)]
    rows = packing.pack(documents(texts), vocabulary).collect()
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own = ids[r.doc_id - 1][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, own in enumerate(ids, 1):
        assert sum(p[2] for p in pieces[i]) == len(own)
        assert len(pieces[i]) == -(-len(own) // 1024)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.02 * sum(map(len, ids)) / 1024 + 1


@given(st.lists(st.integers(1, 50), max_size=400))
@settings(max_examples=100, deadline=None)
def test_best_fit_moves_fill_sequences_without_gaps(lengths):
    places = packing.Places(packing.best_fit_moves(Counter(lengths), 50), 50)
    seen, sequences = Counter(), defaultdict(list)
    for length in lengths:
        sequence, offset = places.find(length, seen[length])
        seen[length] += 1
        sequences[sequence].append((offset, length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 50


def test_fingerprints_estimate_weighted_similarity():
    rng = random.Random(3)
    sampler, errors = fingerprints.Sampler(), []
    for _ in range(60):
        base = [f"w{rng.randint(0, 60)}" for _ in range(300)]
        at = rng.randint(0, 300)
        other = base[:at] + [f"v{rng.randint(0, 60)}" for _ in range(300 - at)]
        bags = [Counter(zip(t, t[1:])) for t in (base, other)]
        true = sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())
        a, b = sampler.signatures([" ".join(base), " ".join(other)])
        errors.append((a == b).mean() - true)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1


def test_equal_texts_have_equal_fingerprints(documents, odd_texts):
    found = fingerprints.add_fingerprints(documents(odd_texts + odd_texts), {"text": "print"})
    rows = {r.doc_id: r for r in found.select("*", fingerprints.likeness("print", "print").alias("same")).collect()}
    n = len(odd_texts)
    assert all(rows[i].print == rows[i + n].print and rows[i].same == 1.0 and rows[i].tag == "x" for i in range(1, n + 1))
    assert rows[1].print == rows[2].print == "0" * 256


def test_labeller_on_unseen_layouts():
    model, features, rng = extraction.trained_labeller(), extraction.Features(), random.Random(99)
    pages = [labelled_page(rng) for _ in range(200)]
    found = model.chances([features.of(page_blocks(html)) for html, _ in pages])
    right = sum(int(((p > 0.5) == np.array(labels, bool)).sum()) for (_, labels), p in zip(pages, found))
    assert right >= 0.98 * sum(len(labels) for _, labels in pages)


def test_labeller_gradients():
    """Against finite differences of the loss."""
    model, features, rng = extraction.BlockLabeller(1), extraction.Features(), random.Random(4)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    made = [labelled_page(rng) for _ in range(4)]
    pages = [features.of(page_blocks(html)) for html, labels in made if labels]
    labels = [labels for _, labels in made if labels]

    def loss():
        chances = np.concatenate(model.chances(pages))
        return -np.log(np.where(np.concatenate(labels), chances, 1 - chances)).mean()

    grads = model.gradients(pages, labels)
    for name, at in (("on_in", (3, 5)), ("back_state", (2, 40)), ("on_bias", (7,)), ("out", (20,))):
        old, step = model.weights[name][at], 1e-3
        model.weights[name][at] = old + step
        up = loss()
        model.weights[name][at] = old - step
        down = loss()
        model.weights[name][at] = old
        assert grads[name][at] == pytest.approx((up - down) / (2 * step), rel=0.05, abs=1e-4)


def test_articles_in_containers_that_training_lacks():
    """A made-up article in containers of other names, with and without a menu."""
    paragraphs = [
        "The committee met on Tuesday to discuss the budget for the coming year and its effects on schools.",
        "Several members asked for a delay, while others wanted a vote at once.",
        "No decision was reached before midnight, and the talks go on next week in the town hall.",
        "Residents can send their views by letter until Friday.",
    ]
    article = "<h1>Town budget delayed</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs)
    menu = "<nav><a href=/>Home</a></nav><ul class=menu><li><a href=/s>Sport</a></li><li><a href=/c>Contact</a></li></ul>"
    footer = "<footer><p>© 2024 The Paper. All rights reserved.</p></footer>"
    containers = [
        "<div class=story>{}</div>",
        "<div id=bodytext>{}</div>",
        "<div><div id=wrap><div class=col-8>{}</div></div></div>",
        "<section class='text block'>{}</section>",
        "<div>{}</div>",
        "{}",
    ]
    framings = ["{}", menu + "{}" + footer, "<form>" + menu + "{}" + footer + "</form>"]
    pages = [page_blocks(f"<body>{framing.format(c.format(article))}</body>") for framing in framings for c in containers]
    model, features = extraction.trained_labeller(), extraction.Features()
    kept = 0
    for page, chances in zip(pages, model.chances([features.of(page) for page in pages])):
        text = [block.text for block, chance in zip(page, chances) if chance > 0.5]
        assert not {"Home", "Sport", "Contact"} & set(text) and not any("rights" in t for t in text)
        kept += sum(p in text for p in paragraphs)
    assert kept >= 0.9 * len(pages) * len(paragraphs)


def test_main_text_of_odd_pages(spark):
    article = "<article><h1>Title &amp; more</h1><p>First <b>bold\n text</b> here &lt;ok&gt;.<p>Second<br>line.</article>"
    pages = [
        (1, "u", f"<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><a href=x>Home</a></nav>{article}<footer>&copy; site</footer>"),
        (2, None, None),
        (3, "u", ""),
        (4, "u", "<nav><ul><li><a href=x>Only</a><li><a>menus</a></ul></nav>"),
    ]
    found = extraction.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        1: "Title & more\nFirst bold text here <ok>.\nSecond line.",
        2: "",
        3: "",
        4: "",
    }


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<b>", "<img src=x>", ""])
def test_a_head_without_end_tag_hides_no_text(start):
    page = f"<html><head><meta charset=utf-8><title>t</title><style>p {{}}</style>\n{start}Seen<p>text</html>"
    assert [b.text for b in page_blocks(page)] == ["Seen", "text"]


def test_formulas_stay_in_their_text():
    formula = (
        "<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>"
        "<annotation encoding='application/x-tex'>x=\\frac12</annotation>"
        "<annotation-xml><apply><eq/><ci>x</ci></apply></annotation-xml></semantics></math>"
    )
    assert [b.text for b in page_blocks(f"<p>Where {formula} holds.<p>Next")] == ["Where x= 1 2 holds.", "Next"]


def test_quality_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.fit(docs, labels.where("doc_id % 4 <> 1"))
    rows = quality.score(docs, model).join(labels, "doc_id").where("doc_id % 4 = 1").collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in rows]) > 0.93


def test_quality_without_labels_rejects_nothing(documents, odd_texts, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(odd_texts)
    rows = quality.score(docs, quality.fit(docs, labels), carry=("text", "tag")).collect()
    assert len(rows) == len(odd_texts) and min(r.score for r in rows) > 0.99
    assert {r.doc_id: r.row.text for r in rows} == dict(enumerate(odd_texts, 1))
