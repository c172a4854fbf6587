"""Token alignment against a comparison of all token ends."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from linewise.llm import alignment


@pytest.fixture(scope="module")
def pair():
    files = Path(os.environ["TOKENIZER_DIR"])
    return alignment.TokenizerPair((files / "byte_bpe_50k.json").read_text(), (files / "piece_bpe_32k.model").read_bytes())


TEXTS = [
    None, "", " ", "a", "The weather, today.", "The weather, today.", "x<|endoftext|>y </s>", "  two  spaces\n\n\tand\r\nlines ",
    "日本語のテキスト ß é 👩‍🔬 é", "▁ is the mark itself", "\x00 zero", "no" * 3000, "1234567890 3.14 don't WE'LL", " x　y",
]


def _brute(aligner, text):
    if not text:
        return [], [], []
    a = aligner.tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = aligner.pieces.encode(text)
    data = (" " + text).encode()
    if any(b"".join(own[i] for i in ids) != data for own, ids in ((aligner.pair.a, a), (aligner.pair.b, b))):
        return [], [], []
    ends = [{sum(len(own[i]) for i in ids[: n + 1]): n + 1 for n in range(len(ids))} for own, ids in ((aligner.pair.a, a), (aligner.pair.b, b))]
    groups, at = [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = ends[0][end], ends[1][end]
        groups.append((a[at[0] : to[0]], b[at[1] : to[1]]))
        at = to
    return a, b, groups


def test_alignment_equals_all_shared_ends(spark, pair):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, links int")
    aligned = alignment.align_tokens(docs.repartition(3), pair)
    counts = alignment.count_links(aligned, pair)
    got = {r.doc_id: r for r in alignment.rate_links(aligned, pair, counts).collect()}
    aligner = alignment.Aligner(pair)
    want = [_brute(aligner, t) for t in TEXTS]
    links = Counter((a[-1], b[-1]) for _, _, groups in want for a, b in groups)
    most = {second: max(n for (_, b), n in links.items() if b == second) for _, second in links}
    assert len(got) == len(TEXTS) and counts.sum() == sum(links.values())
    for i, (a, b, groups) in enumerate(want):
        row, own = got[i], [(x[-1], y[-1]) for x, y in groups]
        assert (row.n_a, row.n_b, row.n_links) == (len(a), len(b), len(groups)), TEXTS[i]
        assert row.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (row.n_best, row.count_sum) == (sum(links[x] == most[x[1]] for x in own), sum(links[x] for x in own))
    assert got[9].n_a == 0 and got[6].n_a > 0


def test_forgetting_alignments_changes_nothing(pair, monkeypatch):
    texts = [" ".join(f"word{i % k}, x" for i in range(300)) for k in (40, 50, 60)]
    aligner = alignment.Aligner(pair)
    whole = [*aligner.align(texts), *aligner.align(texts)]
    monkeypatch.setattr(alignment, "MAX_REMEMBERED", 3)
    assert [*aligner.align(texts), *aligner.align(texts)] == whole


def test_byte_letters_cover_every_byte():
    letters = alignment.byte_letters()
    assert sorted(letters.values()) == list(range(256)) and letters["Ġ"] == 0x20 and letters["A"] == 0x41


def test_no_documents_have_no_links(pair, no_docs):
    aligned = alignment.align_tokens(no_docs, pair)
    counts = alignment.count_links(aligned, pair)
    assert alignment.rate_links(aligned, pair, counts).count() == 0 and not np.any(counts)
