"""Identify the language of texts with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a fixed-length window, the
strongest answer of each filter is kept, and a softmax layer turns them into
probabilities. Since the input is bytes, a filter is one weight per byte value and
position, so a layer is a table look-up and no byte needs an embedding. The network
is trained with numpy on labelled text and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linewise.llm.tables import chunks, map_batches

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# Labelled documents the network is trained on, at most.
MAX_FIT_ROWS = 4000
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    """Whether the text has a letter; digits in circles and fractions are none."""
    return any(map(str.isalpha, text or ""))


def windows_of(texts: Iterable[str], size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts' lower-cased bytes, padded with zeros, and each one's text."""
    data = [t.lower().encode() or b"\0" for t in texts]
    counts = [-(-len(d) // size) for d in data]
    flat = b"".join(d.ljust(n * size, b"\0") for d, n in zip(data, counts))
    return np.frombuffer(flat, np.uint8).reshape(-1, size), np.repeat(np.arange(len(data)), counts)


class ByteNetwork:
    """Weights of the network and the languages it knows."""

    def __init__(self, languages: list[str], widths: tuple[int, ...] = WIDTHS, filters: int = FILTERS, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in widths]
        self.dense = rng.normal(0, 0.1, (len(widths) * filters + 1, len(languages))).astype(np.float32)

    def _answers(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's answer at every position."""
        for table in self.filters:
            span = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :span]]
            for k in range(1, len(table)):
                total += table[k][windows[:, k : k + span]]
            yield total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """A row of language probabilities for each window."""
        out = []
        for start in range(0, len(windows), 256):  # stays in the processor's cache
            best = [a.max(axis=1) for a in self._answers(windows[start : start + 256])]
            out.append(_softmax(np.maximum(np.hstack(best), 0) @ self.dense[:-1] + self.dense[-1]))
        return np.vstack(out)

    def train(self, windows: np.ndarray, labels: np.ndarray, *, steps: int = 1500, batch: int = 64, rate: float = 0.05, seed: int = 0) -> None:
        """Stochastic gradient steps with per-weight step sizes on labelled windows."""
        rng = np.random.default_rng(seed)
        seen = [np.full_like(t, 1e-3) for t in self.filters]
        seen_dense = np.full_like(self.dense, 1e-3)
        for _ in range(steps):
            pick = rng.integers(len(windows), size=batch)
            own = windows[pick]
            answers = list(self._answers(own))
            where = [a.argmax(axis=1) for a in answers]
            best = np.hstack([np.take_along_axis(a, w[:, None], 1)[:, 0] for a, w in zip(answers, where)])
            hidden = np.hstack([np.maximum(best, 0), np.ones((batch, 1), np.float32)])
            error = _softmax(hidden @ self.dense)
            error[np.arange(batch), labels[pick]] -= 1
            error /= batch
            back = (error @ self.dense[:-1].T) * (best > 0)
            step = hidden.T @ error
            seen_dense += step**2
            self.dense -= rate * step / np.sqrt(seen_dense)
            size = self.filters[0].shape[2]
            for i, (table, total, at) in enumerate(zip(self.filters, seen, where)):
                part = back[:, i * size : (i + 1) * size]
                for k in range(len(table)):
                    step = np.zeros_like(table[k])
                    np.add.at(step, (np.take_along_axis(own, at + k, 1), np.arange(size)[None]), part)
                    total[k] += step**2
                    table[k] -= rate * step / np.sqrt(total[k])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its probability, averaged over the windows; ``und`` without a letter."""
        lettered = [i for i, t in enumerate(texts) if has_letter(t)]
        out = [(UNKNOWN, 0.0)] * len(texts)
        if lettered and self.languages:
            windows, owner = windows_of(texts[i] for i in lettered)
            # Windows count by their letters, so digits and padding have no say.
            weight = ((windows >= 0x61) & (windows != 0x7F)).sum(axis=1) + 1e-6
            total = np.zeros((len(lettered), len(self.languages)))
            np.add.at(total, owner, self.probabilities(windows) * weight[:, None])
            total /= total.sum(axis=1, keepdims=True)
            for i, row in zip(lettered, total):
                out[i] = self.languages[int(row.argmax())], float(min(row.max(), 1.0))
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(rows: Iterable[tuple[str | None, str]], *, steps: int = 1500) -> ByteNetwork:
    """Train a network on (text, language) rows; texts without a letter teach nothing."""
    rows = [(t, lang) for t, lang in rows if lang is not None and has_letter(t)]
    languages = sorted({lang for _, lang in rows})
    network = ByteNetwork(languages)
    if len(languages) > 1:
        windows, owner = windows_of(t for t, _ in rows)
        labels = np.array([languages.index(lang) for _, lang in rows])[owner]
        order = np.random.default_rng(1).permutation(len(windows))
        counts = np.bincount(labels, minlength=len(languages))
        # Each language is met equally often.
        share = np.concatenate([np.resize(order[labels[order] == k], counts.max()) for k in range(len(languages))])
        network.train(windows[share], labels[share], steps=steps)
    return network


def fit_on(docs: DataFrame, *, max_rows: int = MAX_FIT_ROWS) -> ByteNetwork:
    """Train on at most ``max_rows`` documents with a language, drawn by a hash of ``doc_id``."""
    drawn = docs.where("lang is not null and text is not null").select("doc_id", "lang")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "lang").collect()
    return fit((r.text, r.lang) for r in sorted(rows, key=lambda r: (r.doc_id, r.lang, r.text or "")))


def identify_language(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` in place of any such columns.

    Null texts and texts without a letter get ``und`` and 0. Only ``text`` is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "lang_score")
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_at):
            found = shared.value.predict(batch.column(text_at).to_pylist())
            added = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "lang_pred", "lang_score"])

    return map_batches(docs, run, StructType(docs.schema.fields.copy()).add("lang_pred", "string").add("lang_score", "double"))
