"""Text encoders by name.

- 'hashing-<d>': the feature-hashing encoder of length d (default 768).
- Any other name is taken as a sentence-transformers model name with its
  vector length, as in 'all-mpnet-base-v1@768'. The workers need that library
  and the model; the program that starts the job doesn't.
"""

from __future__ import annotations

import numpy as np

from scholarflow.encoders.base import TextEncoder, check_compatible, checked_length
from scholarflow.encoders.hashing import hashing_encoder

DEFAULT_ENCODER = "hashing-768"


def sentence_model_encoder(model_name: str, dim: int) -> TextEncoder:
    """Adapter for a pretrained sentence model (loaded once per worker)."""

    def make():
        from sentence_transformers import SentenceTransformer

        model = SentenceTransformer(model_name)

        prompt = (getattr(model, "prompts", None) or {}).get(getattr(model, "default_prompt_name", None)) or ""

        def tokens(text: str) -> int:
            if not callable(model.tokenizer):
                return _words(text)  # models of word vectors
            # With what the model puts before and around a text.
            return len(model.tokenizer(prompt + text, truncation=False, verbose=False)["input_ids"])

        return whole_texts(lambda texts: model.encode(texts, convert_to_numpy=True), model.max_seq_length, tokens)

    return TextEncoder(model_name, dim, make)


def _words(text: str) -> int:
    return len(text.split())


def _fitting(text: str, at: int, limit: int, tokens) -> int:
    """Where the longest part from `at` on ends that holds `limit` tokens at most."""
    fits, over = at + 1, min(len(text), at + 4 * limit)
    while tokens(text[at:over]) <= limit:
        if over == len(text):
            return over
        fits, over = over, min(len(text), 2 * over - at)
    while over - fits > 1:
        middle = (fits + over) // 2
        if tokens(text[at:middle]) <= limit:
            fits = middle
        else:
            over = middle
    return fits


def text_parts(text: str, limit: int, tokens=_words) -> list[str]:
    """Consecutive parts of a text that hold `limit` tokens at most. Words stay
    whole, but for those that start a part and exceed it."""
    if tokens(text) <= limit:
        return [text]
    parts, at = [], 0
    while text[at:].strip():
        at += len(text[at:]) - len(text[at:].lstrip())
        end = _fitting(text, at, limit, tokens)
        if end < len(text) and not text[end].isspace():
            space = max((i for i in range(at, end) if text[i].isspace()), default=end)
            end = space if tokens(text[at:space]) <= limit else end
        parts.append(text[at:end].rstrip())
        at = end
    return parts


def whole_texts(encode, limit: int, tokens=_words):
    """An encoder of whole texts from one that reads `limit` tokens at most:
    the mean of a text's parts, weighted by their tokens."""

    def run(texts) -> np.ndarray:
        parts, owner, weight = [], [], []
        for i, text in enumerate(texts):
            for part in text_parts(text, limit, tokens):
                parts.append(part)
                owner.append(i)
                weight.append(max(1, tokens(part)))
        vectors = np.asarray(encode(parts), dtype=np.float64)
        out = np.zeros((len(texts), vectors.shape[1]))
        np.add.at(out, owner, vectors * np.array(weight)[:, None])
        return out / np.bincount(owner, weight)[:, None]

    return run


def get_encoder(name: str = DEFAULT_ENCODER, dim: int | None = None) -> TextEncoder:
    if name.startswith("hashing-"):
        return hashing_encoder(int(name.split("-", 1)[1]))
    model, _, length = name.partition("@")
    if dim is None and not length.isdigit():
        raise ValueError(f"give the vector length of model {name!r}, as in {model}@768")
    return sentence_model_encoder(model, dim or int(length))


__all__ = [
    "DEFAULT_ENCODER",
    "TextEncoder",
    "check_compatible",
    "checked_length",
    "get_encoder",
    "hashing_encoder",
    "sentence_model_encoder",
    "text_parts",
    "whole_texts",
]
