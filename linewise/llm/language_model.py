"""Score texts with a three-word language model that is larger than any one machine.

Documents are dealt into batches. Each batch sends its distinct words and runs of three
words to shards: a word by its hash, a run by the hash of its first two words, so a frequent
word's successors are spread over all shards. A shard adds up the counts of the training
documents and builds a trie in memory-mapped files: word pairs, joined by pointers to their
successors. A pair's node holds the weight of the estimate from one word less, a
successor's node its smoothed share in the pair's occurrences, each as a byte. Each batch's runs
are searched in the trie, and the batch scores its documents from the answers. What is
sent grows with the distinct runs of the input; no task holds the whole model.

Each level is smoothed towards the one below with a Dirichlet prior: the more often a
context stands in training, the more its own successors count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from linewise.llm.tables import map_groups, save
from linewise.llm.trie import ContextTrie, quantised
from linewise.llm.words import mix

# Text of a batch, and text whose runs a shard holds.
BATCH_BYTES = 8 << 20
SHARD_BYTES = 24 << 20
# How many occurrences of a context weigh as much as the estimate from one word less.
PRIOR = {2: 1000.0, 3: 10.0}

_END = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)
# 56 bits tell pairs apart well enough; the empty byte costs nothing when sent.
_PAIR_BITS = ~np.uint64(0xFF)
_ASKED = "shard int, batch int, words binary, word_counts binary, pairs binary, sizes binary, successors binary, counts binary"
_ANSWERS = "batch int, shard int, word_counts binary, weights binary, weight_values binary, shares binary, share_values binary, total long, distinct long"


def _word_hashes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's number of words; each different word is hashed once."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))).combine_chunks()
    words = split.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)), np.uint64, len(words.dictionary))
    # White space at either end of a text leaves an empty word there.
    real = np.array(pc.not_equal(pc.binary_length(words.dictionary), 0))
    at = words.indices.to_numpy()
    is_word = real[at]
    counts = np.diff(np.append(0, np.cumsum(is_word))[split.offsets.to_numpy() - split.offsets[0].as_py()])
    return hashes[at[is_word]], counts


class _Batch:
    """Distinct words, word pairs and successors of pairs of a batch of documents, all rising."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("doc_id")
        hashes, counts = _word_hashes(table.column("text"))
        flat, self.sizes = np.insert(hashes, np.cumsum(counts), _END), counts + 1
        self.first = np.cumsum(self.sizes) - self.sizes
        self.train = np.repeat(table.column("train").to_numpy(zero_copy_only=False).astype(bool), self.sizes)
        self.words, self.word_at = np.unique(flat, return_inverse=True)
        before = np.roll(flat, 1)
        before[self.first] = _END  # a text begins where another has ended
        self.pairs, self.pair_at = np.unique(mix(flat ^ mix(before)) & _PAIR_BITS, return_inverse=True)
        after = np.roll(flat, -1) >> _HALF
        after[self.first + self.sizes - 1] = 0  # nothing follows an end
        self.runs = (self.pair_at.astype(np.uint64) << _HALF) | after


def _cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of the rising keys begins, and the end."""
    bounds = np.array([(i << 64) // shards for i in range(shards)], np.uint64)
    return np.append(np.searchsorted(keys, bounds), len(keys))


def _pack(numbers: np.ndarray) -> bytes:
    """Byte planes of the numbers, as many as the largest needs, after their number; compressed."""
    width = max((int(numbers.max(initial=0)).bit_length() + 7) // 8, 1)
    return zstandard.compress(bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    data = zstandard.decompress(data)
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view("<u8")[:, 0]


def _rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.uint64)


def _ask(table: pa.Table, shards: int) -> pa.Table:
    """The batch's words and runs with their counts in training documents, a row for each shard."""
    batch, number, rows = _Batch(table), table.column("batch")[0].as_py(), []
    word_counts = np.bincount(batch.word_at[batch.train], minlength=len(batch.words))
    runs = np.sort((batch.runs << np.uint64(1)) | batch.train)
    starts = np.flatnonzero(np.diff(runs >> np.uint64(1), prepend=~np.uint64(0)))
    counts = np.add.reduceat(runs & np.uint64(1), starts)
    runs = runs[starts] >> np.uint64(1)
    sizes = np.bincount((runs >> _HALF).astype(np.int64), minlength=len(batch.pairs))
    word_cuts, pair_cuts = _cuts(batch.words, shards), _cuts(batch.pairs, shards)
    run_cuts = np.append(0, np.cumsum(sizes))[pair_cuts]
    for shard in range(shards):
        word, pair, run = (slice(cuts[shard], cuts[shard + 1]) for cuts in (word_cuts, pair_cuts, run_cuts))
        if word.start < word.stop or pair.start < pair.stop:
            gaps = [_pack(np.diff(keys, prepend=np.uint64(0))) for keys in (batch.words[word], batch.pairs[pair])]
            successors = runs[run].astype("<u4").tobytes()  # the lower half
            rows.append((shard, number, gaps[0], _pack(word_counts[word]), gaps[1], _pack(sizes[pair]), successors, _pack(counts[run])))
    types = [pa.int32()] * 2 + [pa.binary()] * 6
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in _ASKED.split(", ")])


def _trie(pairs: list[np.ndarray], sizes: list[np.ndarray], successors: list[np.ndarray], counts: list[np.ndarray]) -> tuple[ContextTrie, np.ndarray, np.ndarray]:
    """A trie of the runs seen in training, and what the bytes of its two levels stand for."""
    contexts, at = np.unique(np.concatenate(pairs), return_inverse=True)
    seen = np.concatenate(counts)
    runs = ((np.repeat(at.astype(np.uint64), np.concatenate(sizes)) << _HALF) | np.concatenate(successors))[seen > 0]
    order = np.argsort(runs)
    runs, seen = runs[order], seen[seen > 0][order].astype(np.int64)
    starts = np.flatnonzero(np.diff(runs, prepend=~np.uint64(0)))
    runs, seen = runs[starts], np.add.reduceat(seen, starts) if len(starts) else seen
    context = (runs >> _HALF).astype(np.int64)
    total = np.bincount(context, seen, len(contexts))
    shares, share_values = quantised(seen / (total[context] + PRIOR[3]), 0.0)
    known = np.flatnonzero(total)
    weights, weight_values = quantised(PRIOR[3] / (total[known] + PRIOR[3]), 1.0)
    trie = ContextTrie(contexts[known], np.bincount(context, minlength=len(contexts))[known], runs & np.uint64(0xFFFFFFFF), weights, shares)
    return trie, weight_values, share_values


def _answer(table: pa.Table) -> pa.Table:
    """Add up a shard's counts, build its trie and search it for each batch's runs.

    Also the shard's number of training tokens and of different ones, with one answer.
    """
    def column(name: str, read: Callable[[bytes], np.ndarray]) -> list[np.ndarray]:
        return [read(v.as_py()) for v in table.column(name)]

    words = column("words", _rising)
    keys, at = np.unique(np.concatenate(words), return_inverse=True)
    counts = np.bincount(at, np.concatenate(column("word_counts", _unpack)), len(keys)).astype(np.int64)
    word_counts = [_pack(counts[own]) for own in np.split(at, np.cumsum([len(w) for w in words])[:-1])]
    pairs, sizes = column("pairs", _rising), [s.astype(np.int64) for s in column("sizes", _unpack)]
    successors = column("successors", lambda data: np.frombuffer(data, "<u4"))
    trie, weight_values, share_values = _trie(pairs, sizes, successors, column("counts", _unpack))
    found = [[_pack(codes) for codes in trie.find(*asked)] for asked in zip(pairs, sizes, successors)]
    trie.close()
    rows, rest = len(found), [0] * (len(found) - 1)
    return pa.table({
        "batch": table.column("batch"), "shard": table.column("shard"), "word_counts": pa.array(word_counts, pa.binary()),
        "weights": pa.array([f[0] for f in found], pa.binary()), "weight_values": pa.array([weight_values.tobytes()] * rows, pa.binary()),
        "shares": pa.array([f[1] for f in found], pa.binary()), "share_values": pa.array([share_values.tobytes()] * rows, pa.binary()),
        "total": pa.array([int(counts.sum()), *rest], pa.int64()), "distinct": pa.array([int((counts > 0).sum()), *rest], pa.int64()),
    })


def _score(docs: pa.Table, answers: pa.Table, tokens: int, distinct: int) -> pa.Table:
    """Score a batch's documents from the shards' answers, which follow each other as its keys do."""
    batch, answers = _Batch(docs), answers.sort_by("shard").to_pylist()

    def values(name: str) -> np.ndarray:
        return np.concatenate([np.frombuffer(a[f"{name}_values"], np.float32)[_unpack(a[f"{name}s"])] for a in answers]).astype(float)

    counts = np.concatenate([_unpack(a["word_counts"]) for a in answers]).astype(np.int64)[batch.word_at]
    single = (counts + 0.5) / (tokens + 0.5 * (distinct + 1))
    context = np.roll(counts, 1)
    context[batch.first] = counts[batch.first + batch.sizes - 1]  # as many starts as ends
    weight = values("weight")[batch.pair_at]
    pairs = PRIOR[3] / weight - PRIOR[3]  # the pair's occurrences, from its weight
    smoothed = (np.minimum(pairs, context) + PRIOR[2] * single) / (context + PRIOR[2])
    # Nodes tell of the token after their pair; a first token has only one word of context.
    share = np.roll(values("share")[np.unique(batch.runs, return_inverse=True)[1]], 1)
    weight = np.roll(weight, 1)
    share[batch.first], weight[batch.first] = 0, 1
    smoothed = np.minimum(share + weight * smoothed, 1)

    def add(x: np.ndarray) -> np.ndarray:
        return np.add.reduceat(x, batch.first)

    return pa.table({
        "doc_id": batch.ids, "n_tokens": pa.array(batch.sizes), "n_known": pa.array(add((counts > 0).astype(np.int64))),
        "train_tokens": pa.array(np.full(len(batch.sizes), tokens, np.int64)), "base_score": pa.array(add(np.log10(single))), "score": pa.array(add(np.log10(smoothed))),
    })


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of every text under a model of the texts that ``train`` holds for.

    Tokens are the text's words, A-Z in lower case, and one end. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (single words only) and ``score`` (with up to two words of context). Null and empty texts are an end only; repeated rows
    are scored each; without training texts all tokens are equally unlikely.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, shards = size // BATCH_BYTES + 1, size // SHARD_BYTES + 1
    rows = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    rows = rows.withColumn("batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).cast("int"))
    asked = map_groups(rows, ["batch"], lambda t: _ask(t, shards), _ASKED)
    answers = save(map_groups(asked, ["shard"], _answer, _ANSWERS), "language-model")
    totals = answers.agg(F.sum("total"), F.sum("distinct")).first()
    tokens, distinct = totals[0] or 0, totals[1] or 0
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_groups(
        rows, ["batch"], lambda t, a: _score(t, a, tokens, distinct),
        f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        answers.drop("total", "distinct"),
    )
