"""Token ids of texts, looked up word by word.

The tokenizer normalises character by character, never joins characters across
white space and ignores the white space itself, so the ids of a text are the ids
of its words in order. Most words repeat; each is tokenized once per worker.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

# Words kept per worker; the store is emptied when full, which changes no result.
MAX_WORDS = 1_000_000


class WordIds(dict):
    """Maps a word to its little-endian unsigned 32-bit ids."""

    _current: tuple[int, WordIds] | None = None

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.stops = {s: self._whole(s) for s in (b".", b",")}
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocab.values()) + 1, bool)
        self.ends[[i for t, i in vocab.items() if t.endswith("</w>")]] = True

    @classmethod
    def of(cls, tokenizer_json: str) -> WordIds:
        """The worker's store for this tokenizer, kept from one task to the next."""
        key = hash(tokenizer_json)
        if cls._current is None or cls._current[0] != key:
            cls._current = (key, cls(tokenizer_json))
        return cls._current[1]

    def _whole(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _add(self, words: set[bytes]) -> None:
        """Tokenize new words: those of letters in one go, split at the ends of words."""
        # A full stop or comma after an ASCII letter is a token of its own.
        cores = {w: w[:-1] if w[-1:] in self.stops and w[-2:-1].islower() else w for w in words}
        texts = {c: c.decode() for c in cores.values() if c not in self}
        new = [c for c, text in texts.items() if text.isalpha()]
        if new:
            ids = np.array(self.tokenizer.encode(b" ".join(new).decode(), add_special_tokens=False).ids, "<u4")
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(new):  # else they are tokenized one by one
                data, at = ids.tobytes(), 0
                for word, cut in zip(new, (4 * cuts).tolist()):
                    self[word] = data[at:cut]
                    at = cut
        for word, core in cores.items():
            if core not in self:
                self[core] = self._whole(core)
            if word != core:
                self[word] = self[core] + self.stops[word[-1:]]

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, equal to the tokenizer's own without special tokens added."""
        data = text.encode()
        if any(s in data for s in self.specials):
            return self._whole(data)
        words = data.lower().split()
        ids = [*map(self.get, words)]
        if None in ids:
            if len(self) > MAX_WORDS:
                self.clear()
            self._add({w for w in words if w not in self})
            ids = map(self.__getitem__, words)
        return b"".join(ids)
