"""Removal of repeated passages against brute force over all windows."""

import random
from collections import Counter

import pytest

from linewise.llm import passages


def _brute(texts, size):
    words = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for own in words:
        gone = {j for i in range(len(own) - size + 1) if windows[tuple(own[i : i + size])] > 1 for j in range(i, i + size)}
        out.append((b" ".join(w for j, w in enumerate(own) if j not in gone).decode(), len(own), len(gone)))
    return out


def _check(spark, rows, size):
    frame = spark.createDataFrame([(i, t, "x", 3) for i, t in rows], "doc_id long, text string, anchor string, row int")
    got = passages.remove_repeated_passages(frame.repartition(4), min_words=size).collect()
    want = [(i, *r) for (i, _), r in zip(rows, _brute([t for _, t in rows], size))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_automaton_finds_the_longest_repeated_suffix():
    rng = random.Random(3)
    for _ in range(300):
        texts = [[rng.randrange(3) for _ in range(rng.randint(1, 9))] for _ in range(rng.randint(1, 4))]
        times = [rng.choice([1, 1, 2]) for _ in texts]
        automaton = passages.RunAutomaton()
        states = [automaton.add(t, n) for t, n in zip(texts, times)]
        longest = automaton.longest_repeated()
        runs = Counter()
        for t, n in zip(texts, times):
            for a in range(len(t)):
                for b in range(a + 1, len(t) + 1):
                    runs[tuple(t[a:b])] += n
        for t, own in zip(texts, states):
            for end, state in enumerate(own, 1):
                assert longest[state] == max((end - a for a in range(end) if runs[tuple(t[a:end])] > 1), default=0)


@pytest.mark.parametrize("busy", [1000, 0])
def test_removal_equals_brute_force(spark, monkeypatch, busy):
    """Also where every anchor counts as busy, so that segments are cut down to single windows."""
    monkeypatch.setattr(passages, "MAX_SEGMENTS", busy)
    monkeypatch.setattr(passages, "SHARD_WORDS", 300)
    rng = random.Random(8)

    def words(n, kinds=400):
        return [f"w{rng.randrange(kinds)}" for _ in range(n)]

    shared = [words(n) for n in (11, 12, 13, 30, 60)]
    rows = []
    for i in range(60):
        text = words(rng.randint(0, 30))
        for _ in range(rng.randint(0, 3)):
            text += rng.choice(shared)[rng.randint(0, 3) :] + words(rng.randint(0, 9))
        rows.append((i, " ".join(text)))
    line = words(5)
    rows += [(60, "no " * 200), (61, " \t".join(line * 30)), (62, "\n".join(line * 9 + words(4))), (63, None), (64, ""), (65, "  ")]
    rows += [(7, rows[7][1]), (None, rows[3][1]), (66, rows[3][1].upper()), (67, "ß é\x1c 日本 " * 8), (68, " ".join(words(20_000, 10**6) + shared[4]))]
    _check(spark, rows, 12)


def test_no_documents_and_short_windows(spark, odd_docs, no_docs):
    assert passages.remove_repeated_passages(no_docs).count() == 0
    assert passages.remove_repeated_passages(odd_docs).count() == odd_docs.count()
    with pytest.raises(ValueError):
        passages.remove_repeated_passages(odd_docs, min_words=8)
