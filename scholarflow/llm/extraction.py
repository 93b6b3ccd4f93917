"""Main text of web pages by a recurrent block labeller.

A page is the sequence of its text blocks. Each block is the sum of learned
vectors for the elements and class names around it, for its length and, on
average, for its words, all found by hashing. A bidirectional LSTM reads the
sequence, so every block is judged with the whole page before and after it,
and a logistic output says whether it is article text. The network is trained
in NumPy on labelled layouts, once for each program, and travels to the tasks.

Cases: null and empty pages, and pages without article text, give an empty
text; broken and cut markup is read as far as it goes; repeated rows are
labelled alike; very long pages are read whole; an empty table gives no rows.
"""

from __future__ import annotations

import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.llm.blocks import Block, page_blocks
from scholarflow.llm.common import in_groups
from scholarflow.llm.layouts import labelled_page

BUCKETS, WIDTH, HIDDEN = 4096, 24, 16
_CELLS = 4096  # blocks padded and read together


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Features:
    """Hashed vectors of a block, as bucket numbers and their weights."""

    def __init__(self):
        self._known: dict[str, int] = {}

    def of(self, blocks: list[Block]) -> list[tuple[list[int], list[float]]]:
        """A page's blocks. Elements around all of them tell none apart, such as a
        form that spans the page and its menu, and are left out."""
        everywhere = set(blocks[0].path).intersection(*(b.path for b in blocks)) if blocks else set()
        return [self._block(block, everywhere) for block in blocks]

    def _block(self, block: Block, everywhere: set[str]) -> tuple[list[int], list[float]]:
        words = block.text.lower().split()
        path = [*(p for p in dict.fromkeys(block.path) if p not in everywhere), f"/{block.path[-1] if block.path else ''}", f"#{len(words).bit_length()}"]
        named = [self._bucket("<" + p) for p in path]
        return named + [self._bucket(w) for w in words], [1.0] * len(named) + [1 / len(words)] * len(words)

    def _bucket(self, word: str) -> int:
        found = self._known.get(word)
        if found is None:
            if len(self._known) > 300_000:
                self._known.clear()
            found = self._known[word] = zlib.crc32(word.encode()) % BUCKETS
        return found


class BlockLabeller:
    """Embeddings, one LSTM for each direction and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        n = 4 * HIDDEN
        self.weights = {"words": rng.normal(0, 0.1, (BUCKETS, WIDTH)), "out": rng.normal(0, 0.1, 2 * HIDDEN), "bias": np.zeros(1)}
        for way in ("on", "back"):
            self.weights |= {
                f"{way}_in": rng.normal(0, 0.3, (WIDTH, n)),
                f"{way}_state": rng.normal(0, 0.3, (HIDDEN, n)),
                f"{way}_bias": np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN),  # gates: in, keep, out, new
            }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def chances(self, pages: list[list[tuple]]) -> list[np.ndarray]:
        """For each page's blocks, the chance of being article text. Pages of
        like length are read together."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            n = max(1, _CELLS // len(pages[order[-1]]))
            now, order = order[-n:], order[:-n]
            found, _ = self._forward([pages[i] for i in now], training=False)
            for column, i in enumerate(now):
                out[i] = found[: len(pages[i]), column]
        return out

    def _forward(self, pages: list[list[tuple]], training: bool = True) -> tuple[np.ndarray, tuple]:
        w, sizes = self.weights, np.array([len(p) for p in pages])
        blocks = [b for page in pages for b in page]
        lengths = [len(b[0]) for b in blocks]
        buckets = np.concatenate([b[0] for b in blocks]).astype(np.int64)
        shares = np.concatenate([b[1] for b in blocks]).astype(np.float32)
        starts = np.r_[0, np.cumsum(lengths)[:-1]]
        flat = np.add.reduceat(w["words"][buckets] * shares[:, None], starts, axis=0)
        row = np.concatenate([np.arange(n) for n in sizes])
        column = np.repeat(np.arange(len(pages)), sizes)
        x = np.zeros((sizes.max(), len(pages), WIDTH), np.float32)
        x[row, column] = flat
        seen = (np.arange(sizes.max())[:, None] < sizes).astype(np.float32)
        ways = {way: self._read(x, seen, way, training) for way in ("on", "back")}
        hidden = np.concatenate([ways["on"][0], ways["back"][0]], axis=2)
        logits = hidden @ w["out"] + w["bias"]
        return _sigmoid(logits), (x, seen, hidden, ways, buckets, shares, lengths, row, column)

    def _read(self, x: np.ndarray, seen: np.ndarray, way: str, training: bool) -> tuple:
        """The state after each block; what the gates did is kept for training only."""
        w, steps = self.weights, range(len(x))
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        inputs = x @ w[f"{way}_in"] + w[f"{way}_bias"]
        hidden, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), {}
        for t in steps if way == "on" else reversed(steps):
            z = inputs[t] + h @ w[f"{way}_state"]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            on = seen[t][:, None]
            after = (f * c + i * g) * on
            tanh_c = np.tanh(after)
            if training:
                kept[t] = (h, c, i, f, o, g, tanh_c)
            h, c = o * tanh_c * on, after
            hidden[t] = h
        return hidden, kept

    def gradients(self, pages: list[list[tuple]], labels: list[list[int]]) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over all blocks, through time."""
        found, (x, seen, hidden, ways, buckets, shares, lengths, row, column) = self._forward(pages)
        w, grads = self.weights, {}
        target = np.zeros_like(found)
        target[row, column] = np.concatenate(labels)
        error = (found - target) * seen / seen.sum()
        grads["out"] = np.tensordot(error, hidden, ((0, 1), (0, 1)))
        grads["bias"] = np.array([error.sum()])
        dx = np.zeros_like(x)
        for part, way in enumerate(("on", "back")):
            dh_all = error[:, :, None] * w["out"][part * HIDDEN : (part + 1) * HIDDEN]
            dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            dstate = np.zeros_like(w[f"{way}_state"])
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            steps = range(len(x))
            for t in reversed(steps) if way == "on" else steps:
                h, c, i, f, o, g, tanh_c = ways[way][1][t]
                on = seen[t][:, None]
                dh = (dh + dh_all[t]) * on
                dc = (dc + dh * o * (1 - tanh_c**2)) * on
                dz = np.concatenate(
                    [dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=1
                )
                dz_all[t] = dz
                dstate += h.T @ dz
                dh, dc = dz @ w[f"{way}_state"].T, dc * f
            grads[f"{way}_state"] = dstate
            grads[f"{way}_in"] = np.tensordot(x, dz_all, ((0, 1), (0, 1)))
            grads[f"{way}_bias"] = dz_all.sum(axis=(0, 1))
            dx += dz_all @ w[f"{way}_in"].T
        grads["words"] = np.zeros_like(w["words"])
        np.add.at(grads["words"], buckets, np.repeat(dx[row, column], lengths, axis=0) * shares[:, None])
        return grads


@cache
def trained_labeller(pages: int = 1500, epochs: int = 4, seed: int = 0) -> BlockLabeller:
    """Train on generated layouts with the Adam rule."""
    rng, features = random.Random(seed), Features()
    made = [labelled_page(rng) for _ in range(pages)]
    data = [(features.of(page_blocks(html)), labels) for html, labels in made]
    data = sorted((d for d in data if d[1]), key=lambda d: len(d[1]))
    model = BlockLabeller(seed)
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    batches = [data[i : i + 16] for i in range(0, len(data), 16)]
    step = 0
    for _ in range(epochs):
        for batch in rng.sample(batches, len(batches)):
            step += 1
            grads = model.gradients([d[0] for d in batch], [d[1] for d in batch])
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                model.weights[k] -= (0.01 * change).astype(np.float32)
    return model


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text): the blocks labelled as article text, in page
    order, joined by line feeds."""
    model = trained_labeller()
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html")
    )

    def extracted(batches):
        features = Features()
        for batch in batches:
            at = 0
            for group in in_groups(batch.column("html").to_pylist(), 1 << 20):
                blocks = [page_blocks(html) for html in group]
                chances = model.chances([features.of(page) for page in blocks])
                texts = ["\n".join(b.text for b, p in zip(page, own) if p > 0.5) for page, own in zip(blocks, chances)]
                kept = [batch.column(c).slice(at, len(group)) for c in ("page_id", "url")]
                yield pa.record_batch([*kept, pa.array(texts, pa.string())], names=["page_id", "url", "text"])
                at += len(group)

    kinds = [rows.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    return rows.mapInArrow(extracted, f"page_id {kinds[0]}, url {kinds[1]}, text string")
