"""Find benchmark text inside training documents with a generalised suffix automaton.

The automaton holds every run of words of every benchmark item. A document's
words are streamed through it once; at each word it knows the longest run ending
there that also stands in some item. A run as long as a window is a hit, so the
cost per document does not depend on the number of items. A benchmark too large for
one automaton is dealt into several; a task holds one at a time, takes a large block of
documents through each and unites what they find.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.tables import chunks, map_batches

WINDOW = 10
# Words of items in one automaton, which takes about 900 bytes of memory for each.
MAX_ITEM_WORDS = 300_000
# Text taken through several automata at once, so that loading them costs little beside it.
BLOCK_BYTES = 32 << 20

Span = tuple[int, int]

_KEEP = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
_TO_WORDS = bytes(b if b in _KEEP else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_TO_WORDS).split()


class ItemAutomaton:
    """All runs of words of the items; built once, then walked by each document."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, int]] = []
        self.items: list[str] = []
        self.shortest = window
        wholes: list[tuple[int, int, int]] = []
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            if not words:
                continue
            number = len(self.items)
            self.items.append(str(item))
            state = 0
            for word in words:
                state = self._extend(state, word)
                ends.append((state, number))
            if len(words) < window:
                self.shortest = min(self.shortest, len(words))
                wholes.append((state, len(words), number))
        self._spread(ends, wholes)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the state of the item's words so far; returns its state."""
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        state = self._new(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[state] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return state

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter runs that reach ``known`` a state of their own."""
        copy = self._new(self.length[at] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _spread(self, ends: list[tuple[int, int]], wholes: list[tuple[int, int, int]]) -> None:
        """Which items hold a state's runs, and which short items end in it."""
        self.holders: list[set[int]] = [set() for _ in self.next]
        for state, item in ends:
            self.holders[state].add(item)
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            if self.length[self.link[state]] >= self.window:  # shorter runs are never a window
                self.holders[self.link[state]] |= self.holders[state]
        self.wholes: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for state, length, item in wholes:
            self.wholes[state].append((length, item))
        for state in by_length:
            self.wholes[state] = self.wholes[self.link[state]] + self.wholes[state]

    def spans(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit stretches of words (start, end exclusive; in order, apart) and the items found."""
        ids = [*map(self.vocabulary.get, words)]
        known = np.array([x is not None for x in ids] + [False], bool)
        edges = np.flatnonzero(np.diff(known.astype(np.int8), prepend=0))
        found: list[tuple[int, int]] = []
        items: set[int] = set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= self.shortest:  # fewer known words in a row can't hold a window
                self._walk(ids, start, end, found, items)
        return found, items

    def _walk(self, ids: list[int], start: int, end: int, found: list[tuple[int, int]], items: set[int]) -> None:
        state = matched = 0
        for at in range(start, end):
            word = ids[at]
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            following = self.next[state].get(word)
            if following is None:
                continue
            state, matched = following, matched + 1
            hit = 0
            if matched >= self.window:
                while self.length[self.link[state]] >= self.window:
                    state = self.link[state]
                    matched = self.length[state]
                hit = self.window
                items |= self.holders[state]
            for length, item in self.wholes[state]:
                if length <= matched:
                    items.add(item)
                    hit = max(hit, length)
            if hit:
                first = at + 1 - hit
                while found and found[-1][1] >= first:
                    first = min(first, found.pop()[0])
                found.append((first, at + 1))


def automata(benchmark: DataFrame, window: int = WINDOW) -> list[Broadcast[ItemAutomaton]]:
    """Automata that together hold all of ``benchmark`` (``item_id``, ``text``), sent to executors."""
    context = benchmark.sparkSession.sparkContext
    models: list[Broadcast[ItemAutomaton]] = []
    group: list[tuple[object, str | None]] = []
    held = 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        for size, piece in _pieces(text, window, max(MAX_ITEM_WORDS, window)):
            if group and held + size > MAX_ITEM_WORDS:
                models.append(context.broadcast(ItemAutomaton(group, window)))
                group, held = [], 0
            group.append((item, piece))
            held += size
    if group:
        models.append(context.broadcast(ItemAutomaton(group, window)))
    return models


def _pieces(text: str | None, window: int, most: int) -> Iterator[tuple[int, str | None]]:
    """The text, or stretches of ``most`` words that overlap so that each window is whole in one."""
    words = words_of(text)
    if len(words) <= most:
        yield len(words), text
        return
    for start in range(0, len(words) - window + 1, most - window + 1):
        piece = words[start : start + most]
        yield len(piece), b" ".join(piece).decode()


def _search(models: list[Broadcast[ItemAutomaton]], texts: list[str | None]) -> list[tuple[list[Span], set[str]]]:
    """Hit stretches of words and ids of the items found, for each text."""
    found: list[tuple[list[Span], set[str]]] = [([], set()) for _ in texts]
    for model in models:
        items = model.value
        for at, text in enumerate(texts):
            spans, which = items.spans(words_of(text))
            if spans:
                before, names = found[at]
                found[at] = _united(before, spans), names | {items.items[i] for i in which}
        del items
        if len(models) > 1 and hasattr(model, "_path"):
            vars(model).pop("_value", None)  # free the memory; the value is read from its file when next used
    return found


def _united(a: list[Span], b: list[Span]) -> list[Span]:
    """Stretches covered by either list, in order and apart."""
    if not a:
        return b
    out: list[Span] = []
    for start, end in sorted(a + b):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _blocks(batches: Iterator[pa.RecordBatch], text: int, models: int) -> Iterator[pa.RecordBatch]:
    """Bounded batches; larger ones if they go through several automata."""
    held: list[pa.RecordBatch] = []
    for batch in chunks(batches, text):
        held.append(batch)
        if models < 2 or sum(b.nbytes for b in held) >= BLOCK_BYTES:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW) -> DataFrame:
    """Where each document repeats ``window`` words in a row of a benchmark item.

    An item with fewer words counts when it occurs whole; one without words never
    does. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence),
    ``longest`` (words of the longest hit stretch), ``spans`` (array of start and
    end word, end exclusive) and ``items`` (ids as strings, sorted). A null or empty
    text has no words; repeated rows are judged each; other columns are ignored.
    """
    models = automata(benchmark, window)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in _blocks(batches, 1, len(models)):
            words, hits, longest, spans, names = [], [], [], [], []
            texts = batch.column(1).to_pylist()
            for text, (found, which) in zip(texts, _search(models, texts)):
                words.append(len(words_of(text)))
                hits.append(sum(b - a for a, b in found))
                longest.append(max((b - a for a, b in found), default=0))
                spans.append([{"start": a, "end": b} for a, b in found])
                names.append(sorted(which))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(hits, pa.int64()), pa.array(longest, pa.int64()), pa.array(spans, span), pa.array(names, pa.list_(pa.string()))],
                names=["doc_id", "n_words", "n_hit", "longest", "spans", "items"],
            )

    return map_batches(docs.select("doc_id", "text"), run,
        f"doc_id {id_type}, n_words long, n_hit long, longest long, spans array<struct<start:int,end:int>>, items array<string>",
    )


def remove_benchmark(
    docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, max_coverage: float = 0.5
) -> DataFrame:
    """Cut benchmark passages out of the documents and drop those they mostly consist of.

    Each hit stretch is removed from the text, from its first word to its last. A
    document is dropped when more than ``max_coverage`` of its words are hit. All
    other texts and all columns stay as they are; ``n_chars``, if there is one,
    follows the text.
    """
    models = automata(benchmark, window)
    names = docs.columns
    text_at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches, text_at, len(models)):
            texts = batch.column(text_at).to_pylist()
            left = [_without(t, found, max_coverage) for t, (found, _) in zip(texts, _search(models, texts))]
            columns = batch.columns
            columns[text_at] = pa.array([text for _, text in left], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(pa.array([keep for keep, _ in left]))

    kept = map_batches(docs, run, docs.schema)
    if "n_chars" in names:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def _without(text: str | None, found: list[Span], max_coverage: float) -> tuple[bool, str | None]:
    """Whether to keep the document, and its text without the hit stretches."""
    if not found:
        return True, text
    if sum(b - a for a, b in found) > max_coverage * len(words_of(text)):
        return False, None
    data = text.encode()
    inside = np.frombuffer(data.translate(_TO_WORDS), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    pieces, at = [], 0
    for first, last in found:
        pieces.append(data[at : starts[first]])
        at = int(ends[last - 1])
    return True, b"".join([*pieces, data[at:]]).decode()
