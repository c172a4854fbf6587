"""Remove passages that stand more than once in a corpus, with suffix automata of its repeated parts.

A passage counts from ``min_words`` words on. Every window of that many words has an
anchor, the run of ``ANCHOR_WORDS`` words with the smallest hash in it; a segment is a
stretch of windows with the same anchor. Equal windows have equal anchors, so a segment
whose anchor stands nowhere else holds no repeated window and is done with.

The different segments that remain are the reference. They are dealt into shards by their
anchors, each small enough for a suffix automaton. Streaming a segment through the automaton
of its shard gives, at every word, the longest run ending there that also stands elsewhere;
windows inside such runs are repeated. A segment meets one shard only, however large the
corpus, and copies of a segment are sent once.

An anchor inside a very common passage can have any number of different surroundings. Segments
of an anchor with more than ``MAX_SEGMENTS`` of them are cut again by longer anchors, which few
surroundings share, and at last into single windows, of which there is one for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.tables import chunks, map_batches, map_groups, save
from linewise.llm.words import mix

MIN_WORDS = 35
ANCHOR_WORDS = 8
# Different segments of one anchor in an automaton, and words that a shard holds about.
MAX_SEGMENTS = 1000
SHARD_WORDS = 100_000

# Base of the hashes of runs of words, and its inverse modulo 2^64.
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2**64)
ROW = ["row", "row_check"]


class RunAutomaton:
    """All runs of words of the sequences added, and which of them stand more than once."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.held = [-1], [0], [0]

    def add(self, words: list[int], times: int) -> list[int]:
        """Add a sequence that stands ``times`` times; returns the state of each of its prefixes."""
        following, link, length, held = self.next, self.link, self.length, self.held
        states, last = [], 0
        for word in words:
            state = following[last].get(word)
            if state is None:
                state = len(length)
                following.append({})
                length.append(length[last] + 1)
                link.append(0)
                held.append(0)
                at = last
                while at >= 0 and word not in following[at]:
                    following[at][word] = state
                    at = link[at]
                if at >= 0:
                    link[state] = self._prefix(at, word)
            elif length[state] != length[last] + 1:
                state = self._prefix(last, word)
            held[state] += times
            states.append(state)
            last = state
        return states

    def _prefix(self, at: int, word: int) -> int:
        """The state that ends with ``word`` and whose longest run is one longer than that of ``at``."""
        known = self.next[at][word]
        if self.length[known] == self.length[at] + 1:
            return known
        copy = len(self.length)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[known])
        self.held.append(0)
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def longest_repeated(self) -> np.ndarray:
        """For each state, the length of its longest suffix that stands more than once."""
        link, length = np.array(self.link), np.array(self.length)
        # A suffix that other states extend stands at least where each of them does.
        extended = np.bincount(link[1:], minlength=len(link)) > 0
        at = np.where(extended | (np.array(self.held) > 1) | (link < 0), np.arange(len(link)), link)
        while not np.array_equal(at, further := at[at]):
            at = further
        return length[at]


def _segments(words: np.ndarray, min_words: int, anchor_words: int) -> list[np.ndarray]:
    """Anchor, content hash, first window, number of windows and repeats of a text's segments.

    Neighbours with the same content, as in a text that repeats a line, are one segment.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(np.full(len(words), _BASE, np.uint64)))])
    back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(words), _INVERSE, np.uint64)]))
    windows, n = len(words) - min_words + 1, len(words) - anchor_words + 1
    runs = mix((sums[anchor_words:] - sums[:n]) * back[:n])
    at = np.lib.stride_tricks.sliding_window_view(runs, min_words - anchor_words + 1).argmin(axis=1) + np.arange(windows)
    start = np.flatnonzero(np.diff(at, prepend=-1))
    size = np.diff(start, append=windows)
    content = mix((sums[start + size + min_words - 1] - sums[start]) * back[start] + size.astype(np.uint64))
    anchor = runs[at[start]]
    new = np.flatnonzero(np.concatenate([[True], (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1])]))
    return [anchor[new].view(np.int64), content[new].view(np.int64), start[new], size[new], np.diff(new, append=len(start))]


def _find_segments(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[bytes, int] = {}
        for batch in chunks(batches, 3):
            rows, found = [], []
            for i, text in enumerate(batch.column(3).to_pylist()):
                words = (text or "").encode().split()
                if len(words) < min_words:
                    continue
                if len(hashes) > 200_000:
                    hashes = {}
                hashes.update((w, xxhash.xxh3_64_intdigest(w)) for w in set(words) if w not in hashes)
                found.append(_segments(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), min_words, anchor_words))
                rows.append(np.full(len(found[-1][0]), i))
            if found:
                own = pa.array(np.concatenate(rows))
                columns = [c.take(own) for c in batch.columns[:3]] + [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, names=[*ROW, "n", "anchor", "content", "start", "size", "times"])

    return map_batches(docs.select(*ROW, "n", "text"), run, "row long, row_check long, n long, anchor long, content long, start long, size long, times long")


def _fetch_words(docs: DataFrame, segments: DataFrame, min_words: int) -> DataFrame:
    """``anchor``, ``content``, ``n`` and the words of each segment, read from one text that holds it."""
    asked = segments.groupBy(*ROW).agg(F.collect_list(F.struct("anchor", "content", "n", "start", "size")).alias("asked"))
    texts = docs.select(*ROW, "text").join(asked, ROW).select("text", "asked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 0):
            kept, passages = batch.column(1).flatten(), []
            for text, asked in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.encode().split()
                starts, sizes = (asked.values.field(f).to_pylist() for f in ("start", "size"))
                passages += [b" ".join(words[s : s + n + min_words - 1]).decode() for s, n in zip(starts, sizes)]
            columns = [kept.field(f) for f in ("anchor", "content", "n")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(passages, pa.string())], names=["anchor", "content", "n", "words"])

    return map_batches(texts, run, "anchor long, content long, n long, words string")


def _search_shards(passages: DataFrame, min_words: int) -> DataFrame:
    """Repeated windows of each segment, as ``anchor``, ``content`` and stretches ``first`` to ``last``."""
    words = passages.agg(F.sum(F.length("words"))).first()[0] or 0
    shards = math.ceil(words / 6 / SHARD_WORDS) or 1

    def run(table: pa.Table) -> pa.Table:
        automaton, ids = RunAutomaton(), {}
        states, sizes = [], []
        for text, n in zip(table["words"].to_pylist(), table["n"].to_pylist()):
            own = automaton.add([ids.setdefault(w, len(ids)) for w in text.encode().split()], n)
            states += own[min_words - 1 :]
            sizes.append(len(own) - min_words + 1)
        repeated = automaton.longest_repeated()[np.array(states)] >= min_words
        begins = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        breaks = np.concatenate([[True], owner[1:] != owner[:-1], [True]])
        inside = np.concatenate([[False], repeated, [False]])
        first = np.flatnonzero(repeated & (breaks[:-1] | ~inside[:-2]))
        last = np.flatnonzero(repeated & (breaks[1:] | ~inside[2:]))
        own = owner[first]
        columns = [table["anchor"].take(pa.array(own)), table["content"].take(pa.array(own)), pa.array(first - begins[own]), pa.array(last - begins[own])]
        return pa.table(columns, names=["anchor", "content", "first", "last"])

    dealt = passages.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    return map_groups(dealt, ["shard"], run, "anchor long, content long, first long, last long")


def repeated_windows(docs: DataFrame, min_words: int, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """For each row of ``docs`` its stretches of windows that stand more than once.

    ``docs`` has ``row``, ``row_check``, ``text`` and ``n``, the number of times it stands. A
    stretch has the ``first`` and ``last`` window and occurs ``times`` times, ``step`` words apart.
    """
    segments = save(_find_segments(docs, min_words, anchor_words), "passages")
    n = F.sum(F.col("times") * F.col("n")).alias("n")
    anchors = segments.groupBy("anchor").agg(n).where("n > 1").select("anchor")
    segments = save(segments.join(anchors, "anchor"), "passages")
    one = [F.first(c).alias(c) for c in (*ROW, "start", "size")]
    different = save(segments.groupBy("anchor", "content").agg(n, *one), "passages")
    passages = save(_fetch_words(docs, different, min_words), "passages")
    # An anchor as long as a window has one segment only.
    most = MAX_SEGMENTS if anchor_words < min_words else 2**62
    busy = save(different.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > most).select("anchor"), "passages")
    found = _search_shards(passages.join(busy, "anchor", "left_anti"), min_words)
    if not busy.isEmpty():
        longer = min_words - (min_words - anchor_words) // 3 if anchor_words == ANCHOR_WORDS else min_words
        again = passages.join(busy, "anchor").select(F.col("anchor").alias("row"), F.col("content").alias("row_check"), "n", F.col("words").alias("text"))
        again = repeated_windows(save(again, "passages"), min_words, longer)
        shift = F.explode(F.transform(F.sequence(F.lit(0), F.col("times") - 1), lambda i: i * F.col("step")))
        again = again.select(F.col("row").alias("anchor"), F.col("row_check").alias("content"), "first", "last", shift.alias("shift"))
        found = found.union(again.select("anchor", "content", F.col("first") + F.col("shift"), F.col("last") + F.col("shift")))
    return segments.join(save(found, "passages"), ["anchor", "content"]).select(
        *ROW, (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"), F.col("size").alias("step"), "times"
    )


def remove_repeated_passages(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the words of passages that stand more than once.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each word inside a run of
    ``min_words`` words (more than ``ANCHOR_WORDS``) that also starts anywhere else, in the same
    text or another, is removed; no copy is spared. Returns ``doc_id``, ``text`` (the words left,
    joined by one space), ``n_words`` (before) and ``n_removed``. Words are told apart by
    ASCII white space, in upper and lower case as they are. Null texts have no words; repeated
    rows repeat each other's passages, so both lose them.
    """
    if min_words <= ANCHOR_WORDS:
        raise ValueError(f"min_words must be above {ANCHOR_WORDS}")
    hashes = {"row": F.xxhash64("doc_id", "text"), "row_check": F.xxhash64("text", "doc_id", F.lit(1))}
    own = docs.select("doc_id", "text", F.lit(1).cast("long").alias("n")).withColumns(hashes)
    found = repeated_windows(own, min_words).distinct()
    spans = found.groupBy(*ROW).agg(F.collect_list(F.struct("first", "last", "step", "times")).alias("spans"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts, counts, removed = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = (text or "").encode().split()
                counts.append(len(words))
                if spans.is_valid:
                    first, last, step, times = (spans.values.field(f).to_numpy(zero_copy_only=False) for f in ("first", "last", "step", "times"))
                    shift = (np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)) * np.repeat(step, times)
                    edges = np.bincount(np.repeat(first, times) + shift, minlength=len(words) + 1)
                    edges -= np.bincount(np.repeat(last, times) + shift + min_words, minlength=len(words) + 1)
                    words = [w for w, inside in zip(words, np.cumsum(edges).tolist()) if not inside]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    texts = own.join(spans, ROW, "left").select("doc_id", "text", "spans")
    return map_batches(texts, run, f"doc_id {id_type}, text string, n_words long, n_removed long")
