"""Text operators against brute force, exact round trips and held-out rows, on small built rows."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from linewise.llm import decontamination, fingerprints, language, language_model, near_duplicates, packing
from linewise.llm import page_text, personal_data, revisits, toxicity
from linewise.llm.components import connected_components
from linewise.llm.trie import ContextTrie, quantised
from linewise.llm.vocabulary import WordIds
from pyspark.sql import functions as F

DOC = "doc_id long, text string"


def rows_by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


# Packing ----------------------------------------------------------------------------------------


def test_word_lookup_equals_the_tokenizer(tokenizer_json, odd_docs):
    words = WordIds(tokenizer_json)
    texts = [r.text or "" for r in odd_docs.collect()]
    texts += ["it's We'll don't.,", "x<|endoftext|>y", "a　b,  c.", "ΣΑΣ İstanbul", "A.\n\nB, c", "1,5 ... .,a."]
    for text in texts:
        want = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == want, text[:40]


def test_pieces_rebuild_every_document_and_fill_every_sequence(odd_docs, no_docs, tokenizer_json):
    pieces = packing.pack(odd_docs.repartition(3), tokenizer_json, length=64).collect()
    docs, sequences = defaultdict(bytes), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(docs[p.doc_id]) == 4 * p.start and len(p.ids) == 4 * p.length > 0
        docs[p.doc_id] += p.ids
        sequences[p.sequence_id].append((p.offset, p.length))
    words = WordIds(tokenizer_json)
    assert docs == {r.doc_id: words.encode(r.text or "") + b"\1\0\0\0" for r in odd_docs.collect()}
    assert sorted(sequences) == list(range(len(sequences)))
    for number, own in sequences.items():
        ends = 0
        for offset, length in sorted(own):
            assert offset == ends
            ends += length
        assert ends == 64 or number == len(sequences) - 1
    assert packing.pack(no_docs, tokenizer_json).count() == 0


def test_sequences_are_padded_except_at_a_power_of_two(spark, tokenizer_json):
    docs = spark.createDataFrame([(i, "the") for i in range(6)], DOC).coalesce(1)
    whole = packing.sequences(packing.pack(docs, tokenizer_json, length=8), length=8).orderBy("sequence_id").collect()
    assert [(r.n_tokens, len(r.ids) // 4) for r in whole] == [(8, 8), (4, 4)]
    three = packing.sequences(packing.pack(docs, tokenizer_json, length=9), length=9).orderBy("sequence_id").collect()
    assert [(r.n_tokens, len(r.ids) // 4) for r in three] == [(9, 9), (3, 9)]


# Benchmark --------------------------------------------------------------------------------------


def test_automaton_equals_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        window, letters = rng.choice([2, 3, 4]), "abc"[: rng.choice([1, 2, 3])]
        items = [(i, " ".join(rng.choice(letters) for _ in range(rng.randint(0, 7)))) for i in range(rng.randint(0, 4))]
        doc = [rng.choice(letters + "z").encode() for _ in range(rng.randint(0, 14))]
        automaton = decontamination.ItemAutomaton(items, window)
        spans, found = automaton.spans(doc)
        hit, holding = set(), set()
        for item, text in items:
            words = text.encode().split()
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                for j in range(len(doc) - size + 1):
                    if doc[j : j + size] == words[i : i + size]:
                        hit |= set(range(j, j + size))
                        holding.add(str(item))
        assert {x for a, b in spans for x in range(a, b)} == hit
        assert {automaton.items[i] for i in found} == holding


def test_benchmark_passages_are_cut_out(spark, odd_docs, no_docs):
    item = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"Before, here: {item.upper()}! After " + "x " * 20), (2, item), (3, "clean text")], DOC)
    left = rows_by_id(decontamination.remove_benchmark(docs, bench))
    assert left[1].text == "Before, here: ! After " + "x " * 20 and left[3].text == "clean text" and 2 not in left
    assert decontamination.remove_benchmark(odd_docs, bench).drop("n_chars").exceptAll(odd_docs.drop("n_chars")).count() == 0
    assert decontamination.find_benchmark(odd_docs, bench.where("false")).agg(F.sum("n_hit")).first()[0] == 0
    assert decontamination.find_benchmark(no_docs, bench).count() == 0


def test_a_benchmark_in_several_automata_gives_the_same_results(spark, monkeypatch):
    rng = random.Random(7)
    items = [(i, " ".join(rng.choices("abcd", k=rng.choice([2, 5, 9, 40])))) for i in range(30)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(rng.choices("abcdxyz", k=60))) for i in range(60)] + [(60, None)], DOC)

    def results():
        found = decontamination.find_benchmark(docs, bench, window=4)
        return rows_by_id(found), rows_by_id(decontamination.remove_benchmark(docs, bench, window=4))

    whole = results()
    assert len(decontamination.automata(bench, 4)) == 1 and any(r.n_hit for r in whole[0].values())
    monkeypatch.setattr(decontamination, "MAX_ITEM_WORDS", 15)  # less than the longest items
    assert len(decontamination.automata(bench, 4)) > 10
    assert results() == whole


# Toxicity and language --------------------------------------------------------------------------


def _texts(rng, words, n, size=30):
    return [" ".join(rng.choices(words, k=size)) for _ in range(n)]


def test_toxicity_on_held_out_rows(odd_docs, no_docs):
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    # Made-up insults for the test.
    bad = ["grumblefink", "snotwobble", "dungwhistle"]
    toxic = [f"{t} {rng.choice(bad)} end" for t in _texts(rng, plain, 120)]
    clean = _texts(rng, plain, 300)
    model = toxicity.fit([(t, 1) for t in toxic[:80]] + [(t, 0) for t in clean[:200]])
    assert np.mean([model.score(t) >= 0.5 for t in toxic[80:]]) > 0.95
    assert np.mean([model.score(t) < 0.5 for t in clean[200:]]) > 0.95
    scores = toxicity.score_toxicity(odd_docs, model)
    assert scores.columns == [*odd_docs.columns, "toxicity"]
    assert scores.where("toxicity between 0 and 1").count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, toxicity.fit([])).count() == 0
    named = toxicity.score_toxicity(odd_docs.withColumn("toxicity", F.lit("kept")), model, "own_score")
    assert named.where("toxicity = 'kept' and own_score between 0 and 1").count() == odd_docs.count()


def test_language_on_held_out_rows(odd_docs, no_docs):
    rng = random.Random(3)
    tongues = {"aa": ["bala", "bola", "tula"], "bb": ["kriek", "streng", "pfost"], "cc": ["éöü", "ñàé", "çûî"]}
    rows = [(t, lang) for lang, words in tongues.items() for t in _texts(rng, words, 60)]
    rng.shuffle(rows)
    model = language.fit(rows[:120], steps=300)
    found = model.predict([t for t, _ in rows[120:]])
    assert np.mean([a == b for (a, _), (_, b) in zip(found, rows[120:])]) > 0.95
    got = rows_by_id(language.identify_language(odd_docs, model))
    assert [got[i].lang_pred for i in (0, 1, 2, 8)] == ["und"] * 4 and got[3].lang_pred != "und"
    assert language.identify_language(no_docs, language.fit([])).count() == 0
    assert [p[0] for p in model.predict(["½ ② 7_", ""])] == ["und", "und"] and model.predict(["½ bala"])[0][0] != "und"


# Near duplicates --------------------------------------------------------------------------------


def test_near_duplicate_groups_equal_brute_force(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # several blocks in a family
    rng = random.Random(4)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(60)] for _ in range(6)]
    docs = []
    for i in range(90):
        words = list(base[i % 6 if i < 50 else 0])
        for _ in range(rng.choice([0, 1, 2, 3])):
            words[rng.randrange(60)] = f"w{rng.randrange(1000)}"
        docs.append((i, " ".join(words)))
    sets = [{tuple(t.split()[k : k + 3]) for k in range(len(t.split()) - 2)} for _, t in docs]
    group = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    got = rows_by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, DOC), words=3, similarity=0.8))
    assert [got[i].component_id for i in range(len(docs))] == group
    assert [got[i].n_shingles for i in range(len(docs))] == [len(s) for s in sets]
    odd = rows_by_id(near_duplicates.near_duplicate_groups(odd_docs))
    assert [odd[i].component_id for i in range(8)] == [0, 1, 2, 3, 4, 4, 6, 6]
    assert near_duplicates.drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(99, i) for i in range(50, 70)] + [(5, 5), (11, 10)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 50 for i in [*range(50, 70), 99]}


# Fingerprints -----------------------------------------------------------------------------------


def test_fingerprints_of_equal_edited_and_other_texts(spark, odd_docs, no_docs):
    rng = random.Random(5)
    words = [f"t{i}" for i in range(2000)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), DOC)
    pairs = fingerprints.with_half_replaced(docs)
    lexicon = fingerprints.build_lexicon(docs)
    got = fingerprints.fingerprint(pairs, lexicon, own="text", other="edited")
    got = rows_by_id(got.withColumn("near", fingerprints.likeness(F.col("own"), F.col("other"))))
    assert got[0].own == got[200].own != got[1].own
    assert np.mean([r.near for r in got.values()]) > 0.1
    for i, text in enumerate(texts[1:], 1):
        half = len(text) // 2
        assert got[i].edited == text[: len(text) - half] + texts[i - 1][:half]
    assert got[0].next_id == 200
    named = fingerprints.fingerprint(docs.withColumn("lexicon", F.lit("kept")), lexicon, own="text")
    assert named.where("lexicon = 'kept'").count() == 201 and rows_by_id(named)[5].own == got[5].own
    empty = fingerprints.fingerprint(odd_docs, fingerprints.build_lexicon(odd_docs), own="text")
    assert len({tuple(r.own) for r in empty.where("doc_id < 3").collect()}) == 1
    assert fingerprints.with_half_replaced(no_docs).count() == 0


# Language model ---------------------------------------------------------------------------------


@pytest.mark.parametrize("size, top", [(0, 10), (5, 20), (1000, 5000), (1000, 2**63), (3, 2**64 - 1)])
def test_trie_finds_all_pairs_and_no_others(size, top):
    rng = np.random.default_rng(size)
    contexts = np.unique(rng.integers(0, top, size, dtype=np.uint64))
    successors = [np.unique(rng.integers(0, 300, rng.integers(1, 100))) for _ in contexts]
    sizes = np.array([len(s) for s in successors], np.int64)
    of_contexts, codes = ((np.arange(n) % 255 + 1).astype(np.uint8) for n in (len(contexts), sizes.sum()))
    flat = np.concatenate([np.zeros(0, np.int64), *successors])
    known = dict(zip(zip(np.repeat(contexts, sizes).tolist(), flat.tolist()), codes.tolist()))
    asked = np.concatenate([contexts, contexts + np.uint64(1), rng.integers(0, top, 500, dtype=np.uint64)])
    after = rng.integers(0, 300, 3 * len(asked)).astype(np.uint32)
    trie = ContextTrie(contexts, sizes, flat, of_contexts, codes)
    got = trie.find(asked, np.full(len(asked), 3), after)
    upper = dict(zip(contexts.tolist(), of_contexts.tolist()))
    assert got[0].tolist() == [upper.get(c, 0) for c in asked.tolist()]
    assert got[1].tolist() == [known.get(run, 0) for run in zip(np.repeat(asked, 3).tolist(), after.tolist())]
    trie.close()


def test_bytes_stand_for_few_values_exactly_and_for_many_closely():
    for values in (np.repeat(np.arange(1, 256) / 7, 3), np.geomspace(1e-7, 1, 10_000), np.zeros(0)):
        codes, stand_for = quantised(values, 0.5)
        assert stand_for[0] == 0.5 and 0 not in codes
        assert stand_for[codes] == pytest.approx(values, rel=1e-6 if len(values) < 1000 else 0.04)


def test_texts_are_split_at_ascii_white_space_only(spark):
    texts = [" \t one  TWO\x0b\x0cthree\r\n", "", None, "  ", "\x1cÀ B\u00a0c\x1f d\u2003e\x85", "x"]
    got = rows_by_id(language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), DOC), F.lit(True)))
    words = [(t or "").encode().lower().split() for t in texts]
    assert [got[i].n_tokens for i in range(len(texts))] == [len(w) + 1 for w in words]
    counts = Counter(w for own in words for w in [*own, None])
    for i, own in enumerate(words):
        want = sum(np.log10((counts[w] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for w in [*own, None])
        assert got[i].base_score == pytest.approx(want)


def test_single_word_scores_are_exact_and_pairs_help_on_known_text(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "the cat sat on a mat" if i % 2 else "a dog ran") for i in range(20)] + [(20, "the cat ran far")], DOC)
    got = rows_by_id(language_model.score_texts(docs, F.col("doc_id") < 20))
    counts = Counter(w for i in range(20) for w in [*("the cat sat on a mat" if i % 2 else "a dog ran").split(), None])
    total, distinct = sum(counts.values()), len(counts)
    want = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ["the", "cat", "ran", "far", None])
    assert got[20].base_score == pytest.approx(want) and (got[20].n_tokens, got[20].n_known) == (5, 4)
    assert got[1].score > got[1].base_score
    assert language_model.score_texts(odd_docs, F.lit(False)).where("train_tokens = 0").count() == odd_docs.count()
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_scores_use_two_words_of_context_by_how_often_it_was_seen(spark):
    texts = ["a b c d"] * 12 + ["x b e"] * 12 + ["a b", "b c", ""]
    docs = spark.createDataFrame([*enumerate(texts), (100, "x b c d"), (101, "a b c new b"), (102, "x b e")], DOC)
    got = rows_by_id(language_model.score_texts(docs, F.col("doc_id") < 100))
    seen = [[None, *t.split(), None] for t in texts]
    one = Counter(w for t in seen for w in t[1:])
    two = Counter(p for t in seen for p in zip(t, t[1:]))
    three = Counter(p for t in seen for p in zip(t, t[1:], t[2:]))
    low, high = language_model.PRIOR[2], language_model.PRIOR[3]
    for doc, text in [(100, "x b c d"), (101, "a b c new b"), (102, "x b e")]:
        words, want = [None, *text.split(), None], 0
        for i in range(1, len(words)):
            p = (one[words[i]] + 0.5) / (one.total() + 0.5 * (len(one) + 1))
            p = (two[words[i - 1], words[i]] + low * p) / (one[words[i - 1]] + low)
            if i > 1:
                p = (three[tuple(words[i - 2 : i + 1])] + high * p) / (two[words[i - 2], words[i - 1]] + high)
            want += np.log10(p)
        assert got[doc].score == pytest.approx(want)


def test_text_seen_many_times_is_nearly_certain(spark):
    text = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(i, text) for i in range(1000)] + [(1000, text)], DOC)
    last = rows_by_id(language_model.score_texts(docs, F.col("doc_id") < 1000))[1000]
    assert last.score / last.n_tokens > -0.05 and last.base_score / last.n_tokens < -2


# Personal data ----------------------------------------------------------------------------------


def test_forms_contexts_and_masks(spark, odd_docs, no_docs):
    # Made-up personal data for the test; the staff codes have no form of their own.
    rows = [(i, f"noise {i} é please call desk +1 (555) 010-{1000 + i} now") for i in range(8)]
    rows += [(20, "please call desk 555-0199x7 now"), (21, "mail a.b@c.example, ip 10.0.0.1 and 999.0.0.1"), (22, "4111 1111 1111 1111 4111 1111 1111 1112")]
    docs = spark.createDataFrame(rows, DOC)
    got = rows_by_id(personal_data.find_personal_data(docs).withColumn("t", personal_data.spans_as_text(F.col("spans"))))
    assert got[20].t == "phone:17:27" and got[20].base == []
    assert got[21].t == "email:5:18,ip:23:31"
    masked = rows_by_id(personal_data.mask_personal_data(docs))
    assert masked[3].text == "noise 3 é please call desk [PHONE] now"
    assert masked[21].text == "mail [EMAIL], ip [IP] and 999.0.0.1"
    same = personal_data.mask_personal_data(odd_docs)
    assert same.columns == odd_docs.columns and same.select("doc_id", "text").exceptAll(odd_docs.select("doc_id", "text")).count() == 0
    assert personal_data.find_personal_data(no_docs).count() == 0


# Web pages --------------------------------------------------------------------------------------


def test_main_text_by_marks_and_by_neighbour(spark):
    # Made-up pages for the test.
    frame = "<div>Top line</div>{}<div>All rights reserved</div>"
    pages = [
        (1, "http://a.example/x/1", frame.format("<p>First &amp; only\n text</p>")),
        (2, "http://a.example/x/2", frame.format("<p>Second, which is longer than the template around it</p>")),
        (3, "http://b.example/", "<nav><a>Menu</a></nav><article><h1>Head</h1><p>Bo<b>dy</b><script>x</script></article><footer>F</footer>"),
        (4, None, None), (5, "http://c.example", ""),
    ]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[2] == "Second, which is longer than the template around it"
    assert got[3] == "Head Body" and got[4] == got[5] == ""
    assert "First & only text" in got[1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ([rng.choice("xyz") for _ in range(rng.randint(0, 8))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        common = [a[i] for i in sorted(page_text.shared_lines(a, b))]
        rest = iter(b)
        assert len(common) == best[-1][-1] and all(x in rest for x in common)


def test_revisits_take_the_latest_earlier_response(spark):
    day = "2024-01-0{} 10:00:00"
    rows = [
        ("a", "response", "http://WWW.x.example/p/#top", day.format(1), 200, {"etag": '"1"', "server": "s"}, "d1", "one"),
        ("b", "response", "https://x.example/p", day.format(3), 200, {"etag": '"2"', "server": "s"}, "d2", "two"),
        ("r1", "revisit", "http://x.example/p", day.format(2), 304, {"etag": 'W/"1"', "server": "t", "expires": "soon"}, None, None),
        ("r2", "revisit", "http://x.example/p?utm_source=q", day.format(4), 304, {"etag": '"1"'}, None, None),
        ("r3", "revisit", "http://y.example/", day.format(4), 304, None, None, None),
        ("r4", "revisit", None, None, None, None, None, None),
        ("r5", "revisit", "http://x.example/p", "2024-01-03 10:30:00", 304, {}, None, None),
    ]
    schema = "record_id string, kind string, url string, fetched_at string, status int, headers map<string,string>, digest string, payload string"
    records = spark.createDataFrame(rows, schema).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    got = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r.outcome, r.payload) for k, r in got.items()} == {
        "r1": ("resolved", "one"), "r2": ("changed", None), "r3": ("missing", None), "r4": ("missing", None), "r5": ("resolved", "two"),
    }
    assert got["r1"].headers == {"etag": 'W/"1"', "server": "s", "expires": "soon"}
    assert revisits.resolve_revisits(records.where("false")).count() == 0
    responses = records.where("kind = 'response'")
    assert revisits.resolve_revisits(records.unionByName(responses)).count() == 5
    assert revisits.resolve_revisits(records.unionByName(records)).count() == 10


def test_patterns_are_followed_until_nothing_new_is_learned(spark):
    """Each kind of made-up code follows a pattern that only the code before it makes known."""
    rng = random.Random(2)
    chain = ["write to", "ask for", "look up", "file under", "sent by", "room of"]
    rows = []
    for step, pattern in enumerate(chain):
        for i in range(4):
            value = f"p{i}@x.org" if step == 0 else f"Q{step - 1}{step - 1}00{i}"
            rows += [(len(rows), f"{pattern} {value} now"), (len(rows) + 1, f"{pattern} Q{step}{step}00{i} now")]
    rows.append((len(rows), f"{'long' * 40} words stand {'x' * 200} to Q0000 here"))
    rng.shuffle(rows)
    got = rows_by_id(personal_data.find_personal_data(spark.createDataFrame(rows, DOC)))
    missed = [t for i, t in rows if "Q" in t and len(t) < 100 and not got[i].spans]
    assert not missed
