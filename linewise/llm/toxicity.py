"""Score texts for toxicity by comparing how well two dictionaries compress them.

Two zstandard dictionaries are trained from labelled text: one from what sets
toxic documents apart, one from ordinary documents. A text is cut into windows of
a word each; a window that the toxic dictionary compresses to fewer bytes than the
ordinary one speaks for toxicity. The largest saving in a document, calibrated on
the labelled rows, gives the score. Every word of every text is a window.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linewise.llm.tables import chunks, map_batches

# Labelled documents the model is fitted on, at most.
MAX_FIT_ROWS = 8000
DICTIONARY_BYTES = 4096
MIN_EVIDENCE = 24.0
MIN_RATIO = 10.0
# Evidence for a segment relative to the strongest one.
MIN_SHARE = 0.01
LEVEL, MIN_MATCH = 9, 5
# Windows whose savings a task keeps, some 200 bytes each.
MAX_WINDOWS = 300_000
# Ends every window, so that the compressor also looks for matches in its last bytes.
_TAIL = b" " + b"\n" * 12


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


class CompressionScorer:
    """Two dictionaries and the share of toxic documents at each saving."""

    def __init__(self, toxic: bytes, ordinary: bytes, rates: list[float]):
        self.toxic, self.ordinary, self.rates = toxic, ordinary, rates
        self.savings: dict[bytes, int] = {}

    def __getstate__(self) -> dict:
        return {"toxic": self.toxic, "ordinary": self.ordinary, "rates": self.rates, "savings": {}}

    def _compressors(self) -> tuple:
        if "pair" not in self.__dict__:
            self.pair = tuple(_compressor(d) for d in (self.toxic, self.ordinary))
        return self.pair

    def savings_of(self, text: str | None) -> list[int]:
        """Bytes saved by the toxic dictionary in each distinct window of ``text``."""
        windows = set(_words(text))
        known = self.savings
        if len(known) > MAX_WINDOWS:
            known.clear()
        toxic, ordinary = self._compressors()
        for word in windows:
            if word not in known:
                window = b" " + word + _TAIL
                known[word] = len(ordinary(window)) - len(toxic(window)) if self.toxic else 0
        return [known[w] for w in windows]

    def score(self, text: str | None) -> float:
        savings = self.savings_of(text)
        best = min(max(savings, default=0), len(self.rates) - 1)
        rate = self.rates[max(best, 0)]
        # Among equal savings, documents with more such windows come first.
        return min(rate + 1e-3 * (1 - rate) * (1 - 1 / (1 + sum(s >= max(best, 1) for s in savings))), 1.0)


def _compressor(content: bytes):
    params = zstd.ZstdCompressionParameters.from_level(
        LEVEL, source_size=64, dict_size=2 * DICTIONARY_BYTES, min_match=MIN_MATCH,
        write_checksum=0, write_content_size=0, write_dict_id=0, format=zstd.FORMAT_ZSTD1_MAGICLESS,
    )
    words = zstd.ZstdCompressionDict(content.ljust(8), dict_type=zstd.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=params)
    return zstd.ZstdCompressor(dict_data=words, compression_params=params).compress


def _segments(word: bytes) -> Iterator[bytes]:
    """The word with its spaces, and its beginnings."""
    word = b" " + word
    yield word + b" "
    for size in range(MIN_MATCH, min(len(word), 12) + 1):
        yield word[:size]


def fit(rows: Iterable[tuple[str | None, int]]) -> CompressionScorer:
    """Train both dictionaries and the calibration on (text, label) rows.

    Near copies of a document count once. Without toxic rows, or without ordinary
    ones, all texts get the share of toxic rows as their score.
    """
    rows = [(t, int(y)) for t, y in rows if y is not None]
    held, seen, n = (Counter(), Counter()), set(), [0, 0]
    for text, toxic in rows:
        words = set(_words(text))
        sketch = toxic, *sorted(zlib.crc32(w) for w in words if len(w) > 5)[:3]
        if sketch not in seen:
            seen.add(sketch)
            n[toxic] += 1
            held[toxic].update(words)
    toxic_part = b""
    if all(n):
        found: Counter = Counter()
        for word, count in held[1].items():
            for segment in _segments(word):
                found[segment] += count
        ordinary = dict.fromkeys((s for s, count in found.items() if count >= 3), 0)
        for word, count in held[0].items():
            for segment in _segments(word):
                if segment in ordinary:
                    ordinary[segment] += count
        weighed = []
        for segment, other in ordinary.items():
            ratio = (found[segment] / n[1]) / ((other + 0.5) / n[0])
            if ratio >= MIN_RATIO and found[segment] * math.log(ratio) >= MIN_EVIDENCE:
                weighed.append((found[segment] * math.log(ratio), len(segment), segment))
        weighed.sort(reverse=True)
        for evidence, _, segment in weighed:
            if evidence < MIN_SHARE * weighed[0][0]:
                break
            if segment not in toxic_part and len(toxic_part) + len(segment) <= DICTIONARY_BYTES:
                toxic_part = segment + toxic_part  # the strongest come last, where matches are cheapest
    plain = b" ".join(w for w, _ in sorted(held[0].items(), key=lambda x: (-x[1], x[0])))[:DICTIONARY_BYTES]
    # What toxic and ordinary text have in common is in both and cancels out.
    scorer = CompressionScorer(toxic_part and plain + toxic_part, plain, [0.0])
    best = np.array([max(scorer.savings_of(t), default=0) for t, _ in rows] or [0]).clip(0)
    labels = np.array([y for _, y in rows] or [0])
    scorer.rates = _rising_rates(best, labels)
    scorer.savings = {}
    return scorer


def _rising_rates(levels: np.ndarray, labels: np.ndarray) -> list[float]:
    """Share of toxic rows per level, made to rise by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for level in range(int(levels.max()) + 1):
        own = labels[levels == level]
        if not len(own) and pools:
            pools[-1][2] += 1
            continue
        pools.append([float(own.sum()), float(len(own)), 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [(k + 0.1) / (n + 0.2) for k, n, size in pools for _ in range(int(size))]


def fit_on(docs: DataFrame, labels: DataFrame, *, max_rows: int = MAX_FIT_ROWS) -> CompressionScorer:
    """Fit on at most ``max_rows`` of the labelled documents, drawn by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null label are not used.
    """
    drawn = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic").collect()
    return fit((r.text, r.toxic) for r in sorted(rows, key=lambda r: (r.doc_id, r.toxic, r.text or "")))


def score_toxicity(docs: DataFrame, model: CompressionScorer, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``column``, in place of any column of that name.

    Null and empty texts have no window and get the score of a text without savings.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_at):
            scores = pa.array([shared.value.score(t) for t in batch.column(text_at).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, column])
        shared.value.savings.clear()

    return map_batches(docs, run, StructType(docs.schema.fields.copy()).add(column, "double"))
