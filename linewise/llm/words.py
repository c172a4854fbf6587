"""64-bit hashes of a text's words and of runs of words, for whole batches with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

# Words whose hashes a worker keeps, some 200 bytes each.
MAX_WORDS = 300_000
_FACTORS = np.random.default_rng(20).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """Hash of each word seen by a worker; emptied when full, which changes no result."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and each text's number of words.

        A-Z count as lower case; words end at ASCII white space.
        """
        if len(self) > MAX_WORDS:
            self.clear()
        words = [(t or "").encode().lower().split() for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        return np.fromiter((h for own in words for h in map(self.__getitem__, own)), np.uint64, int(counts.sum())), counts


HASHES = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` words in a row.

    A text with fewer words has one: its whole sequence. Without words it has none.
    """
    hashes, counts = HASHES.of(texts)
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        runs += hashes[k : k + len(runs)] * _FACTORS[k]
    runs = mix(runs)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= size:
            sets.append(np.unique(runs[at : at + n - size + 1]))
        else:
            own = hashes[at : at + n] * _FACTORS[8 : 8 + n]
            sets.append(mix(own.sum(keepdims=True)) if n else own)
        at += n
    return sets
