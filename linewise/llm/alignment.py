"""Align the tokens that two tokenizers make of the same text.

Running sums of token sizes give the byte at which each token ends. Where tokens of both
sides begin with a space at the same byte, the text can be cut: these anchors split it into
windows of about a word. A window's alignment depends on its token ids alone, so it is worked
out once and remembered under them. Neither tokenizer joins characters across a space between
two words, so words that a task has met before are not tokenized again.

Two tokens are linked when they end at the same byte. One is then a suffix of the other,
so the number of different pairs is bounded by the sizes of the vocabularies, not by the
corpus, and their counts can be handed to every task.
"""

from __future__ import annotations

import gc
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linewise.llm.tables import chunks, map_batches

# Characters of the words remembered by a task; forgetting changes no result.
MAX_REMEMBERED = 1_500_000
# Bytes of text taken at once, since every word of it is an object.
TEXT_BYTES = 1 << 20
# A space between two characters that are no white space, where the text can be cut.
CUT = re.compile(r"(?<=\S) (?=\S)")

Ids = tuple[int, ...]
Window = tuple[int, int, str, bytes]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer; none for special tokens."""
    letters, vocab = byte_letters(), tokenizer.get_vocab(with_added_tokens=True)
    special = set(tokenizer.get_added_tokens_decoder())
    out = [b""] * (max(vocab.values()) + 1)
    for token, number in vocab.items():
        if number not in special:
            out[number] = bytes(letters[c] for c in token)
    return out


def piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentencepiece model; none for control tokens."""

    def of(number: int) -> bytes:
        piece = pieces.id_to_piece(number)
        if pieces.is_byte(number):
            return bytes([int(piece[3:-1], 16)])
        return b"" if pieces.is_control(number) or pieces.is_unknown(number) else piece.replace("▁", " ").encode()

    return [of(i) for i in range(pieces.get_piece_size())]


@dataclass
class TokenizerPair:
    """Two tokenizers (a byte-level JSON file, a sentencepiece model) and the pairs they can link."""

    byte_json: str
    piece_model: bytes

    def __post_init__(self) -> None:
        self.a = byte_level_tokens(Tokenizer.from_str(self.byte_json))
        self.b = piece_tokens(sentencepiece.SentencePieceProcessor(model_proto=self.piece_model))
        numbers_a = {t: i for i, t in enumerate(self.a) if t}
        both: dict[bytes, list[int]] = {}
        for i, token in enumerate(self.b):
            both.setdefault(token, []).append(i)
        codes = {i * len(self.b) + j for t, i in numbers_a.items() for n in range(len(t)) for j in both.get(t[n:], ())}
        codes |= {numbers_a[t[n:]] * len(self.b) + j for j, t in enumerate(self.b) for n in range(len(t)) if t[n:] in numbers_a}
        self.codes = np.array(sorted(codes), np.int64)


class Aligner:
    """Aligns texts inside one task."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.tokenizer = Tokenizer.from_str(pair.byte_json)
        self.tokenizer.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pair.piece_model)
        self.sizes = [np.array([len(t) for t in own], np.int64) for own in (pair.a, pair.b)]
        self.lengths = [own.tolist() for own in self.sizes]
        self.names = [[f",{i}" for i in range(len(own))] for own in self.sizes]
        self.spaced = [np.array([t[:1] == b" " for t in own]) for own in (pair.a, pair.b)]
        self.words: dict[str, Window | None] = {}
        self.forget()

    def forget(self) -> None:
        """Set everything remembered aside; what is met again before the next time is kept."""
        self.old, self.words, self.held = self.words, {}, 0
        self.windows: dict[tuple[Ids, Ids], Window] = {}

    def recall(self, words: set[str]) -> list[str]:
        """Take words that were set aside back; returns those never met."""
        new = []
        for word in words:
            if word not in self.words:
                self.held += len(word)
                if word in self.old:
                    self.words[word] = self.old[word]
                else:
                    new.append(word)
        return new

    def window(self, a: Ids, b: Ids) -> Window:
        """Tokens of either side, the groups as text, and the codes of the pairs that end them."""
        (sizes_a, sizes_b), (names_a, names_b), width = self.lengths, self.names, len(self.pair.b)
        groups, links = [], array("q")
        j = end_a = end_b = 0
        left = right = ""
        for token in a:
            end_a += sizes_a[token]
            left += names_a[token]
            while end_b < end_a:
                other = b[j]
                end_b += sizes_b[other]
                right += names_b[other]
                j += 1
            if end_a == end_b:
                groups.append(f"{left[1:]}|{right[1:]}")
                links.append(token * width + other)
                left = right = ""
        return len(a), len(b), ";".join(groups), links.tobytes()

    def cut(self, words: list[str]) -> list[tuple[Ids, Ids] | None]:
        """The ids of both sides for each word and the space before it.

        All words are tokenized as one text, which is cut at the anchors before them. Where a
        tokenizer changes a text, its words are taken one by one, and the changed ones are None.
        """
        text = " " + " ".join(words)
        data = text.encode()
        sides = self.tokenizer.encode(text, add_special_tokens=False).ids, self.pieces.encode(text[1:])
        if any(b"".join(map(own.__getitem__, ids)) != data for own, ids in zip((self.pair.a, self.pair.b), sides)):
            return [None] if len(words) == 1 else [self.cut([w])[0] for w in words]
        sizes = np.array([len(w.encode()) + 1 for w in words])
        starts, cuts = np.cumsum(sizes) - sizes, []
        for ids, own, spaced in zip(sides, self.sizes, self.spaced):
            ends = np.cumsum(own[ids])
            at = np.searchsorted(ends, starts, side="right")
            if not (np.array_equal(ends[at] - own[np.array(ids)[at]], starts) and spaced[np.array(ids)[at]].all()):
                raise ValueError("a token crosses the space between two words")
            cuts.append([tuple(ids[i:j]) for i, j in zip(at.tolist(), [*at[1:].tolist(), len(ids)])])
        return list(zip(*cuts))

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, bytes]]:
        """Tokens of either side, groups and links; nothing if a tokenizer changes the text."""
        if self.held > MAX_REMEMBERED:
            self.forget()
        split = [CUT.split(t) if t else [] for t in texts]
        new = self.recall(set(chain.from_iterable(split)))
        if new:
            for word, ids in zip(new, self.cut(new)):
                if ids and ids not in self.windows:
                    self.windows[ids] = self.window(*ids)
                self.words[word] = ids and self.windows[ids]
        for words in split:
            found = [*map(self.words.__getitem__, words)]
            if not found or None in found:
                yield 0, 0, "", b""
                continue
            n_a, n_b, groups, links = zip(*found)
            links = np.searchsorted(self.pair.codes, np.frombuffer(b"".join(links), np.int64))
            yield sum(n_a), sum(n_b), ";".join(groups), links.astype("<i4").tobytes()


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """The smallest groups of tokens of either tokenizer that cover the same bytes.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated rows
    aligned each. Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``groups`` (such as
    ``5,8|7;9|4,4``: ids of the first tokenizer, then of the second) and ``links`` (for each
    group, the number in ``pair.codes`` of the two tokens that end it, little-endian 32-bit).
    The text is taken with a space before it. Null and empty texts have no tokens, nor have
    those that a tokenizer doesn't give back byte by byte.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pair)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        gc.disable()  # what is remembered holds no cycles, and looking for some takes a tenth of the time
        for batch in chunks(batches, most=TEXT_BYTES):
            aligner = aligner or Aligner(shared.value)
            n_a, n_b, groups, links = zip(*aligner.align(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), pa.array(links, pa.binary())],
                names=["doc_id", "n_a", "n_b", "groups", "links"],
            )
        gc.enable()

    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {id_type}, n_a long, n_b long, groups string, links binary")


def count_links(aligned: DataFrame, pair: TokenizerPair) -> np.ndarray:
    """How often each pair of ``pair.codes`` is linked in the corpus."""
    size = len(pair.codes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=size)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["pair", "n"])

    totals = map_batches(aligned.select("links"), run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[totals["pair"].to_numpy()] = totals["n"].to_numpy()
    return counts


def rate_links(aligned: DataFrame, pair: TokenizerPair, counts: np.ndarray) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A link is among the best when no token of the first tokenizer is linked more often with
    its token of the second; ``count_sum`` adds up the counts of the links.
    """
    second = pair.codes % len(pair.b)
    most = np.zeros(len(pair.b), np.int64)
    np.maximum.at(most, second, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[second]))
    at = aligned.columns.index("links")
    kept = [f for f in aligned.schema.fields if f.name != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, best = shared.value
        for batch in batches:
            links = [np.frombuffer(x, "<i4") for x in batch.column(at).to_pylist()]
            rated = [[len(x) for x in links], [int(best[x].sum()) for x in links], [int(known[x].sum()) for x in links]]
            columns = [c for i, c in enumerate(batch.columns) if i != at] + [pa.array(r, pa.int64()) for r in rated]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + ["n_links", "n_best", "count_sum"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return map_batches(aligned, run, f"{types}, n_links long, n_best long, count_sum long")
